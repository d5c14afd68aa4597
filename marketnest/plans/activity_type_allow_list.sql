-- Activities of an exact job-related type; repeats stay.
SELECT * FROM activities
WHERE type IN ('CandidatesListViewed', 'CandidateViewed', 'BidOnCandidate', 'IntroducedToEmployer')
