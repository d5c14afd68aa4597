-- Activities from midnight 30 days before 2027-01-01 onward; repeats stay.
SELECT * FROM activities WHERE created_at >= TIMESTAMP '2026-12-02 00:00:00'
