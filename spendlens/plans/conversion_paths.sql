-- Ten most frequent touch-type paths and the number of distinct paths.
WITH tp AS (SELECT DISTINCT * FROM touchpoints),
p AS (
  SELECT customer_id,
         string_agg(coalesce(touchpoint_type, 'unknown'), ' -> ' ORDER BY timestamp, touchpoint_id) AS path
  FROM tp GROUP BY customer_id),
c AS (SELECT path, count(*) AS customers FROM p GROUP BY path),
r AS (SELECT row_number() OVER (ORDER BY customers DESC, path ASC)::INTEGER AS rank, path, customers FROM c)
SELECT rank, path, customers, (SELECT count(*) FROM c) AS unique_paths FROM r WHERE rank <= 10
