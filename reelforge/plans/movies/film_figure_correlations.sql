WITH films AS (
  SELECT kaggle_id, budget, revenue, runtime, popularity, vote_average,
    vote_count::DOUBLE AS vote_count, raters::DOUBLE AS raters, mean_rating
  FROM ({{merged_movies}}) LEFT JOIN ({{film_rating_stats}}) ON movie_id = kaggle_id
  WHERE metadata_ord IN (SELECT ord FROM ({{first_film_rows}}))
), known AS (
  FROM (UNPIVOT films ON COLUMNS(* EXCLUDE (kaggle_id)) INTO NAME figure VALUE amount)
  WHERE amount > 0
), ranked AS (
  SELECT a.figure AS figure_a, b.figure AS figure_b,
    (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
    (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
  FROM known a JOIN known b USING (kaggle_id)
  WINDOW by_a AS (PARTITION BY a.figure, b.figure ORDER BY a.amount),
    by_b AS (PARTITION BY a.figure, b.figure ORDER BY b.amount)
), figures AS (
  SELECT unnest([
    'budget', 'revenue', 'runtime', 'popularity', 'vote_average', 'vote_count', 'raters',
    'mean_rating'
  ]) AS figure
), pairs AS (
  SELECT a.figure AS figure_a, b.figure AS figure_b
  FROM figures a JOIN figures b ON a.figure < b.figure
)
SELECT figure_a, figure_b, count(rank_a) AS films,
  CASE
    WHEN count(DISTINCT rank_a) > 1 AND count(DISTINCT rank_b) > 1
    THEN round(corr(rank_a, rank_b), 9)
  END AS rank_correlation
FROM pairs LEFT JOIN ranked USING (figure_a, figure_b)
GROUP BY figure_a, figure_b
