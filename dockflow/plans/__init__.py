"""End-to-end jobs. Each takes ``(spark, data_dir, **parameters)``, reads the
stored tables under ``data_dir`` and returns the job's result DataFrame.
Jobs that store a table write it to ``store_root`` when given (a persistent
store) or else under a fresh run folder of the shared checkpoint root, and
return the rows read back from storage."""
