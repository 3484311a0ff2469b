-- Rated rows of the ratings-with-titles view, with the rating time as a UTC timestamp.
SELECT r.user_id, r.movie_id, m.title, r.rating, make_timestamp(r.ts * 1000000) AS rated_at
FROM ratings r JOIN movies m USING (movie_id) WHERE r.rating IS NOT NULL
