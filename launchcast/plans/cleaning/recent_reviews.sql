-- Each game's 30 newest English review texts.
SELECT appid, list(review ORDER BY created_at DESC, review_id DESC)[1:30] AS reviews, len(reviews) AS n_reviews_scraped,
       list_avg(list(length(review) ORDER BY created_at DESC, review_id DESC)[1:30]) AS avg_review_len
FROM (SELECT DISTINCT * FROM user_reviews WHERE lang = 'english' AND review IS NOT NULL)
GROUP BY appid
