-- Each product's current details record as typed columns.
-- uses: fetch_numbers, release_calendar, language_counts
SELECT appid, name, type, coalesce(d.is_free, false) AS is_free,
       CASE WHEN d.is_free THEN 0 WHEN isfinite(price_overview.initial) THEN price_overview.initial / 100 END
           AS price_usd,
       CAST(coalesce(trunc(number['required_age']), 0) AS BIGINT) AS required_age, n_supported_languages,
       coalesce(platforms.windows, false) AS supports_windows, coalesce(platforms.mac, false) AS supports_mac,
       coalesce(platforms.linux, false) AS supports_linux,
       coalesce([coalesce(entry.description, '') FOR entry IN d.genres IF entry IS NOT NULL], []) AS genres,
       coalesce([coalesce(entry.description, '') FOR entry IN d.categories IF entry IS NOT NULL], []) AS categories,
       CAST(coalesce(trunc(number['achievements.total']), 0) AS BIGINT) AS n_achievements,
       coalesce(len(screenshots), 0) AS n_screenshots_api, coalesce(len(movies), 0) AS n_movies,
       coalesce(len(dlc), 0) AS n_dlc, number['metacritic.score'] AS metacritic_score, calendar.release_date,
       coalesce(d.release_date.coming_soon, false) AS coming_soon, coalesce(developers, []) AS developers,
       coalesce(publishers, []) AS publishers, short_description, detailed_description AS detailed_description_raw,
       number['recommendations.total'] AS recommendations_total
FROM current_details AS d
JOIN fetch_numbers USING (fetch_id)
JOIN release_calendar AS calendar USING (appid)
JOIN language_counts USING (appid)
