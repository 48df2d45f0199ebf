"""Named queries over a data directory.

Every query is a function `(spark, data_dir) -> DataFrame`. The directory holds the tables `plays`,
`new_plays`, `play_files`, `track_features`, `predictions`, `ground_truth`, `monitor_log` and
`model_metrics`, each as `<name>.parquet`. Queries that write data use a new workspace under
`spark.checkpoint.dir`; to choose the output location, call the underlying job directly.
"""
