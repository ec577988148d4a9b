"""Jobs: each public function of the form ``job(spark, source_dir, ...)``
reads the input tables under ``source_dir`` and returns its result table."""
