SELECT window_start, count(*) AS submissions, count(review_id) AS corrections, avg(score) AS avg_score
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - unnest(range(7))::INTEGER AS window_start
      FROM (SELECT DISTINCT * FROM review_inbox))
GROUP BY window_start
