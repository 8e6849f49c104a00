WITH contacts AS (
    SELECT DISTINCT campaign_cd, channel, task_id,
        task_id IN (SELECT task_id FROM contact_responses WHERE task_id IS NOT NULL) AS answered
    FROM contact_history
    WHERE campaign_cd IS NOT NULL AND channel IS NOT NULL AND task_id IS NOT NULL
), campaigns AS (
    SELECT campaign_cd, count(*) AS n_contacts, count(*) FILTER (answered) AS n_answered,
        (count(DISTINCT channel) - 1) * (count(DISTINCT answered) - 1) AS df
    FROM contacts GROUP BY ALL
), cells AS (
    SELECT campaigns.*, coalesce(n, 0) AS observed, by_channel::DOUBLE * by_outcome / n_contacts AS expected
    FROM campaigns
    JOIN (SELECT campaign_cd, channel, count(*) AS by_channel FROM contacts GROUP BY ALL) USING (campaign_cd)
    JOIN (SELECT campaign_cd, answered, count(*) AS by_outcome FROM contacts GROUP BY ALL) USING (campaign_cd)
    LEFT JOIN (SELECT campaign_cd, channel, answered, count(*) AS n FROM contacts GROUP BY ALL)
        USING (campaign_cd, channel, answered)
), tested AS (
    SELECT campaign_cd, n_contacts, n_answered, df,
        sum(greatest(abs(observed - expected) - if(df = 1, 0.5, 0), 0) ^ 2 / expected) AS statistic
    FROM cells GROUP BY ALL
), tailed AS (
    -- The upper chi-square tail, from the power series of the incomplete gamma function.
    SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic > 2 * df + 100 THEN 0 ELSE 1 - list_sum(list_transform(
        range(2 * df + 300), lambda i: exp((df / 2 + i) * ln(statistic / 2) - statistic / 2 - lgamma(df / 2 + i + 1)))) END AS tail
    FROM tested
)
SELECT campaign_cd, n_contacts, n_answered, statistic, df, if(tail < 1e-9, 0, tail) AS p_value FROM tailed
