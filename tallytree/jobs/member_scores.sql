-- The rows that member documents are built from.
-- Any query will do that returns id_no, modelcode and r_bb as text. With a seq column, the
-- highest seq wins where a member has several scores for one model.
SELECT seq, id_no, modelcode, r_bb
FROM member_scores
