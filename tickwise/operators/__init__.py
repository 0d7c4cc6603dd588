"""DataFrame-to-DataFrame operators: returns, risk, intraday bars, sectors, pairs, portfolios and strategies."""
