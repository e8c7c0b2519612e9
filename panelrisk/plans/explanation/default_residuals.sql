-- The error of each logged tree score for default, with the record's trust.
-- uses: logged_scores, record_trust_scores
SELECT fold, trust_band, abs(label - score) AS residual, 1 + 0.6 * (1 - trust_score) AS scale
FROM logged_scores JOIN record_trust_scores USING (record_id)
WHERE target = 'default_12m' AND model = 'trees'
