-- The five nearest other valid embeddings of each valid embedding by Euclidean distance.
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0),
p AS (
  SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id,
         sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
  FROM v a JOIN v b ON a.vec_id <> b.vec_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM p)
SELECT query_id, rank::INTEGER AS rank, neighbor_id, distance FROM r WHERE rank <= 5
