WITH evened AS (
    -- Going through text rounds each number as it is written, halves to even.
    SELECT *, list_transform(
        list_transform([bmi, charges], lambda x: try_cast(x::VARCHAR AS DECIMAL(34, 20)) * 1000),
        lambda x: (round(x) - if(abs(x) % 2 = 0.5, sign(x), 0))::BIGINT / 1000) AS rounded
    FROM insured_people
)
SELECT min(row_id) AS row_id, age, sex, rounded[1] AS bmi, children,
    CASE evened.smoker WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS smoker, region, rounded[2] AS charges, count(*) AS copies
FROM evened
GROUP BY ALL
