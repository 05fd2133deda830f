-- The Kaplan-Meier curve of the lengths of stock-outs, for every whole number of days.
WITH lengths AS (
  SELECT restocked_at,
         (epoch_us(coalesce(restocked_at, last_seen_at)) - epoch_us(started_at)) / 86400000000 AS days,
         CAST(if(restocked_at IS NULL, floor(days), ceil(days)) AS BIGINT) AS days_out
  FROM stockout_spells
), steps AS (
  SELECT days_out, count(restocked_at) AS restocked, count(days) - restocked AS still_open,
         CAST(sum(count(days)) OVER (ORDER BY days_out DESC) AS BIGINT) AS at_risk
  FROM (SELECT unnest(range(max(days_out) + 1)) AS days_out FROM lengths)
  LEFT JOIN lengths USING (days_out)
  GROUP BY days_out
)
SELECT *, product(1 - restocked / at_risk) OVER (ORDER BY days_out) AS sold_out_share FROM steps
