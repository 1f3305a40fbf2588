-- The counts that the responder sketches estimate.
SELECT period, count(*) AS responses, count(DISTINCT employee_id) AS responders
FROM (SELECT employee_id, unnest([strftime(response_date, '%Y-%m'), strftime(response_date, '%Y'), 'all']) AS period
      FROM survey_responses
      WHERE employee_id IS NOT NULL)
GROUP BY period
