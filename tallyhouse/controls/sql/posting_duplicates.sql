SELECT * EXCLUDE (arrived_at), count(*) AS copies, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at, sum(debet_amount) - min(debet_amount) AS excess_debet_amount
FROM ft_posting_f
GROUP BY ALL
HAVING copies >= 2
