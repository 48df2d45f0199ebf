SELECT * EXCLUDE (ts_min, ts_max) FROM ${dated_gold}
