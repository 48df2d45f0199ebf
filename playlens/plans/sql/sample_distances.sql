-- Expects `sides`: the values of both samples for each `part` that is compared.
WITH shares AS (
    SELECT
        *,
        count(*) FILTER (is_reference) OVER up_to
            / nullif(count(*) FILTER (is_reference) OVER whole, 0) AS reference_share,
        count(*) FILTER (NOT is_reference) OVER up_to
            / nullif(count(*) FILTER (NOT is_reference) OVER whole, 0) AS current_share
    FROM sides
    WINDOW
        whole AS (PARTITION BY part, feature),
        up_to AS (PARTITION BY part, feature ORDER BY round(value, 6))
)
SELECT
    part,
    feature,
    count(*) FILTER (is_reference) AS reference_values,
    count(*) FILTER (NOT is_reference) AS current_values,
    max(abs(reference_share - current_share)) AS distance
FROM shares
GROUP BY part, feature
