WITH films AS (FROM ({{budgeted_films}}) WHERE revenue > 0),
labels AS (
  SELECT movie_id AS kaggle_id, genre FROM ({{genres_of_films}})
  UNION SELECT kaggle_id, 'all' FROM films
), entries AS (
  SELECT genre, unnest([strftime(release_date, '%Y'), 'all']) AS period, budget, revenue
  FROM films JOIN labels USING (kaggle_id)
)
SELECT genre, period, count(*) AS films, sum(budget) AS total_budget, sum(revenue) AS total_revenue,
  median(revenue / budget) AS median_return
FROM entries
GROUP BY genre, period
