SELECT payer_id, least(greatest(floor(score * 10), 0), 9)::INT AS score_band, count(*) AS scored_requests,
       avg(score) AS mean_score, avg(approved::INT) AS approval_rate, avg((score - approved::INT) ** 2) AS brier_score
FROM {scored_outcomes}
GROUP BY 1, 2
