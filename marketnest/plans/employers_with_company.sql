-- Employers whose company exists.
SELECT u.* FROM users u WHERE u.type = 'Employer' AND u.company_id IN (SELECT id FROM companies)
