-- Every settings version with its body as JSON, and whether it is its owner's newest in that feed.
SELECT docid, ownerid, feed, syscosmosts, CASE WHEN json_valid(body) THEN body::json END AS doc,
    row_number() OVER (PARTITION BY ownerid, feed ORDER BY syscosmosts DESC, docid DESC) = 1 AS is_newest
FROM config_feed
