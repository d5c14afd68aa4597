-- Offers whose company and auction membership both exist, flattened.
SELECT o.id AS offer_id, o.*, c.name AS company_name, c.slug AS company_slug, c.industry AS company_industry, c.size_range AS company_size_range, c.website AS company_website, c.created_at AS company_created_at, c.updated_at AS company_updated_at,
       m.id AS membership_id, m.candidate_id AS membership_candidate_id, m.status AS membership_status, m.created_at AS membership_created_at, m.updated_at AS membership_updated_at, m.responded_at AS membership_responded_at, m.preferred AS membership_preferred, m.start_at AS membership_start_at, m.close_at AS membership_close_at, m.uncurated AS membership_uncurated, m.ml_model_id AS membership_ml_model_id, m.ml_confidence_score AS membership_ml_confidence_score, m.approval_type AS membership_approval_type, m.vertical_id AS membership_vertical_id, m.region_id AS membership_region_id, m.offers_count AS membership_offers_count, m.auto_reactivation AS membership_auto_reactivation
FROM offers o
JOIN companies c ON c.id = o.company_id
JOIN auction_memberships m ON m.id = o.auction_membership_id
