"""Jobs and report queries: each public function takes ``(spark, root, ...)``,
reads the raw tables below ``root`` and returns a DataFrame."""
