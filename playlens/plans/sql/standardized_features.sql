SELECT
    track_uri,
    data_split,
    label,
    (
        COLUMNS('_score|plays|_rate|hour|ms_')
        - avg(COLUMNS('_score|plays|_rate|hour|ms_')) FILTER (data_split = 'train') OVER ()
    ) / coalesce(
        nullif(
            stddev_pop(COLUMNS('_score|plays|_rate|hour|ms_'))
                FILTER (data_split = 'train') OVER (),
            0
        ),
        1
    )
FROM ${training_matrix}
QUALIFY bool_or(data_split = 'train') OVER ()
