"""End-to-end queries and jobs; each public function takes ``(spark, data_dir)``."""
