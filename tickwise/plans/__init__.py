"""The jobs: one function per job taking (spark, data_dir), with reference SQL beside it."""
