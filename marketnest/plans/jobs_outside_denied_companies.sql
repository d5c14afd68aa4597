-- Jobs whose company is set and not on the deny-list.
SELECT * FROM jobs WHERE company_id IS NOT NULL AND company_id NOT IN (257, 258, 7480, 11342)
