WITH plays AS (SELECT * FROM new_plays)
SELECT * FROM ${silver_plays}
