-- Per sparse dataset: rows, null labels, empty vectors, width, non-zero counts,
-- label set and malformed vectors.
SELECT dataset, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE label IS NULL)::BIGINT AS null_label,
       count(*) FILTER (WHERE len(indices) = 0)::BIGINT AS empty,
       max(num_features)::INTEGER AS num_features,
       max(len(indices))::INTEGER AS max_nnz,
       sum(len(indices))::BIGINT AS total_nnz,
       coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []) AS labels,
       count(*) FILTER (WHERE indices <> list_sort(list_distinct(indices))
                         OR len(list_filter(indices, lambda i: i < 0 OR i >= num_features)) > 0
                         OR len(indices) <> len("values"))::BIGINT AS bad_vectors
FROM sparse_points GROUP BY dataset
