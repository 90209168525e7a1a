-- Words of review comments with the mean score of their reviews, and its distance from that of all reviews with words.
WITH r AS (SELECT DISTINCT * FROM shop_reviews),
w AS (SELECT review_score AS score, list_distinct(regexp_extract_all(lower(strip_accents(concat_ws(' ', review_comment_title, review_comment_message))), '\p{L}+')) AS words
      FROM r WHERE review_score IS NOT NULL)
SELECT word, count(*) AS reviews, avg(score) AS avg_review_score, avg(score) - (SELECT avg(score) FROM w WHERE len(words) > 0) AS score_gap
FROM (SELECT score, unnest(words) AS word FROM w) GROUP BY 1 ORDER BY 4, 1
