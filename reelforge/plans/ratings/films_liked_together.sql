WITH RECURSIVE likes AS (FROM ({{current_ratings}}) WHERE rating >= 4),
films AS (
  SELECT movie_id, list(user_id) AS fans, (SELECT count(DISTINCT user_id) FROM likes) AS all_users
  FROM likes
  GROUP BY movie_id
  HAVING count(*) >= 5
), film_sets AS (
  SELECT [movie_id] AS movie_ids, fans, all_users FROM films
  UNION ALL
  SELECT list_append(movie_ids, movie_id), list_intersect(s.fans, f.fans) AS common, s.all_users
  FROM film_sets AS s JOIN films AS f ON movie_id > movie_ids[-1]
  WHERE len(common) >= 5 AND len(common) * 5000 >= s.all_users
)
SELECT movie_ids, len(fans) AS users, len(fans) / all_users AS support
FROM film_sets
WHERE len(movie_ids) > 1
