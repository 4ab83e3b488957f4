-- uses: scored_lines
WITH described AS (
    SELECT
        count(*) AS line_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
        quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS maximum, maximum - minimum AS span, std * pow(line_count, -0.2) AS bandwidth,
        map_entries(histogram(x)) AS scores
    FROM (SELECT sentiment_score AS x FROM scored_lines)
    HAVING line_count > 0
)
SELECT
    * EXCLUDE (span, bandwidth, scores),
    [
        coalesce(list_sum([
            score.value FOR score IN scores
            IF bin = if(span = 0, 0, least(49, floor(50 * (score.key - minimum) / span + 1e-9)))
        ]), 0)::BIGINT
        FOR bin IN range(50)
    ] AS bin_counts,
    [
        if(estimate < 1e-100, 0, estimate)
        FOR estimate IN [
            list_sum([
                score.value
                    * exp(-0.5 * pow((minimum + span * point / 199 - score.key) / bandwidth, 2))
                FOR score IN scores
            ]) / (line_count * bandwidth * sqrt(2 * pi()))
            FOR point IN range(if(span = 0, 0, 200))
        ]
    ] AS density
FROM described
