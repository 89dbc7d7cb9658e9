-- Two more decimal places hold the halves and quarters that the medians can have.
WITH volumes AS (SELECT on_date, account_rk, (credit_amount + debet_amount)::DECIMAL(34, 10) AS volume FROM daily_sums),
medians AS (
    SELECT account_rk, ((quantile_disc(volume, 0.5) - quantile_disc(-volume, 0.5)) * 0.5)::DECIMAL(34, 10) AS middle
    FROM volumes
    GROUP BY account_rk
    HAVING count(*) >= 10
),
deviations AS (
    SELECT account_rk, middle,
           (quantile_disc(abs(volume - middle), 0.5) - quantile_disc(-abs(volume - middle), 0.5)) * 0.5 AS deviation
    FROM volumes
    JOIN medians USING (account_rk)
    GROUP BY ALL
)
SELECT on_date, account_rk, volume::DECIMAL(38, 8) AS volume, middle::DOUBLE AS median_volume,
       deviation::DOUBLE AS median_deviation, (volume - middle)::DOUBLE / deviation::DOUBLE AS score
FROM volumes
JOIN deviations USING (account_rk)
WHERE deviation > 0 AND volume - middle > 10 * deviation
