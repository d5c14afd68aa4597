"""Edge cases of the nesting operators and filters, on small invented tables."""

import datetime as dt

from pyspark.sql import functions as F

from marketnest.operators import filters as flt
from marketnest.operators import nesting as N
from marketnest.plans import candidates as C
from marketnest.plans import jobs as J
from marketnest.plans import offers as O

USERS = ("id bigint, type string, slug string, name string, email string, signup_email string, approved boolean, "
         "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz, approved_at timestamp_ntz, "
         "rejected_at timestamp_ntz, profile_id bigint, place_id bigint, company_id bigint, locale_id bigint")


def _user(i, type_="Candidate", profile_id=None, place_id=None, approved=True, company_id=None):
    # Made-up user rows for the tests; the names and addresses belong to no one.
    t = dt.datetime(2026, 1, 1)
    return (i, type_, f"u{i}", f"User {i}", f"u{i}@example.test", None, approved, t, t, None, None, None,
            profile_id, place_id, company_id, None)


def test_attach_gives_null_without_children_and_never_multiplies(spark):
    parents = spark.createDataFrame([(1,), (2,)], "candidate_id bigint")
    kids = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, 9)], "id bigint, candidate_id bigint")
    out = {r.candidate_id: r.kids for r in N.attach(parents, "candidate_id", N.nest(kids, "candidate_id", "kids"), "kids").collect()}
    assert [k.id for k in out[1]] == [10, 11, 12]
    assert out[2] is None


def test_on_empty_variants(spark):
    parents = spark.createDataFrame([(1,), (2,)], "candidate_id bigint")
    kids = spark.createDataFrame([(1, "a"), (1, None)], "candidate_id bigint, name string")
    grouped = N.nest(kids, "candidate_id", "names", value=F.col("name"), order_by=[F.col("name").isNull(), F.col("name")])
    for on_empty, expected in (("null", None), ("empty", []), ("null_element", [None])):
        got = {r.candidate_id: r.names for r in N.attach(parents, "candidate_id", grouped, "names", on_empty=on_empty).collect()}
        assert got[1] == ["a", None]
        assert got[2] == expected


def test_nest_sorts_ties_deterministically_and_keeps_nulls(spark):
    rows = [(1, 1, "b", dt.datetime(2026, 1, 1)), (2, 1, "a", dt.datetime(2026, 1, 1)), (3, 1, "c", None), (4, 1, None, None)]
    sel = spark.createDataFrame(rows, "id bigint, candidate_id bigint, name string, created_at timestamp_ntz")
    got = N.nest(sel, "candidate_id", "skills", value=F.col("name"), order_by=C.skill_selection_order()).first().skills
    assert got == ["a", "b", "c", None]
    # The same result whatever the partitioning and input order.
    shuffled = sel.repartition(3, "id").orderBy(F.rand(7))
    again = N.nest(shuffled, "candidate_id", "skills", value=F.col("name"), order_by=C.skill_selection_order()).first().skills
    assert again == got


def test_nest_values_holding_maps(spark):
    rows = [(2, 1, {"US": "citizen"}), (1, 1, None)]
    df = spark.createDataFrame(rows, "id bigint, candidate_id bigint, auth map<string,string>")
    got = N.nest(df, "candidate_id", "rows").first().rows
    assert [r.id for r in got] == [1, 2]


def test_nest_sorted_values_puts_nulls_first(spark):
    df = spark.createDataFrame([(1, 5), (1, None), (1, 3), (1, 5)], "employer_id bigint, candidate_id bigint")
    got = N.nest_sorted_values(df, "employer_id", "candidate_id", "ids").first().ids
    assert got == [None, 3, 5, 5]


def test_embed_of_dangling_key_is_null_not_struct_of_nulls(spark):
    users = spark.createDataFrame([_user(1, profile_id=7), _user(2, profile_id=99), _user(3)], USERS)
    profiles = spark.createDataFrame([(7, "Engineer")], "id bigint, headline string")
    got = {r.candidate_id: r.profile for r in C.profile_embed(users, profiles).collect()}
    assert got[1].headline == "Engineer"
    assert got[2] is None and got[3] is None


def test_place_that_is_not_an_anchor_gives_no_place(spark):
    users = spark.createDataFrame([_user(1, place_id=10), _user(2, place_id=11)], USERS)
    places = spark.createDataFrame([(10, "A", 1.5, -2.5, 1), (11, "B", 3.0, 4.0, 1)],
                                   "id bigint, address string, latitude double, longitude double, market_id bigint")
    markets = spark.createDataFrame([(1, "M", 10)], "id bigint, name string, place_id bigint")
    got = {r.candidate_id: r for r in C.geo_point(users, places, markets).collect()}
    assert got[1].coords.lat == 1.5 and got[1].coords_array == [-2.5, 1.5]
    assert got[2].coords is None and got[2].coords_array is None


def test_latest_employment_prefers_latest_start_over_highest_id(spark):
    users = spark.createDataFrame([_user(1), _user(2)], USERS)
    emp = spark.createDataFrame(
        [(1, 1, "Late Co", "Lead", dt.date(2020, 1, 1)), (9, 1, "Early Co", "Dev", dt.date(2015, 1, 1)),
         (5, 2, None, "Solo", None)],
        "id bigint, user_id bigint, company string, position string, started date")
    got = {r.candidate_id: r.work_summary for r in C.work_summary(users, emp).collect()}
    assert got == {1: "Lead at Late Co", 2: "Solo"}


def test_question_without_response_is_dropped(spark):
    q = spark.createDataFrame([(1, 100, 5, "q1", "open", "question"), (2, 100, 5, "q2", "open", "question")],
                              "id bigint, sender_id bigint, candidate_id bigint, message string, status string, type string")
    r = spark.createDataFrame([(1, "r1", "done"), (1, "r2", "done")], "question_id bigint, message string, status string")
    got = sorted((x.question_id, x.message, x.response_message) for x in C.question_responses(q, r).collect())
    assert got == [(1, "q1", "r1"), (1, "q1", "r2")]


def test_vocabulary_match_is_case_insensitive_without_trimming(spark):
    skills = spark.createDataFrame([(1, "Sql"), (2, "Rust"), (3, "sql ")], "id bigint, name string")
    vocab = spark.createDataFrame([("SQL",), ("sql",)], "name string")
    got = {r.id: r.normalized_name for r in J.normalize_skills(skills, vocab).collect()}
    assert got == {1: "sql", 2: None, 3: None}


def test_required_embeds_drop_offers_missing_either_side(spark):
    offers = spark.createDataFrame([(1, 10, 20), (2, 10, None), (3, 99, 20)], "id bigint, company_id bigint, auction_membership_id bigint")
    companies = spark.createDataFrame([(10, "C")], "id bigint, name string")
    members = spark.createDataFrame([(20, "approved")], "id bigint, status string")
    out = O.concept_offers(offers, companies, members)
    assert out.columns == ["offer_id", "id", "company_id", "auction_membership_id", "company_name", "membership_id", "membership_status"]
    assert [r.offer_id for r in out.collect()] == [1]


def test_deny_list_drops_null_company(spark):
    jobs = spark.createDataFrame([(1, 257), (2, None), (3, 5)], "id bigint, company_id bigint")
    assert [r.id for r in flt.not_in_list_filter(jobs, "company_id", [257]).collect()] == [3]


def test_active_jobs_rule(spark):
    new = dt.datetime(2026, 12, 20)
    old = dt.datetime(2026, 1, 1)
    jobs = spark.createDataFrame(
        [(1, 257, 99, new), (2, 5, 1, old), (3, None, 1, old), (4, 5, 1, old), (5, 5, 99, old)],
        "id bigint, company_id bigint, primary_role_id bigint, created_at timestamp_ntz")
    viewed = spark.createDataFrame([(2,), (3,), (5,)], "job_id bigint")
    got = sorted(r.id for r in J.active_jobs(jobs, viewed, dt.date(2027, 1, 1)).collect())
    assert got == [1, 2]


def test_candidate_card_limits_to_requested_ids(spark):
    users = spark.createDataFrame([_user(1), _user(2)], USERS)
    profiles = spark.createDataFrame([], "id bigint, headline string")
    sel = spark.createDataFrame([(1, 1, 7, None), (2, 2, 8, None)], "id bigint, candidate_id bigint, skill_id bigint, created_at timestamp_ntz")
    skills = spark.createDataFrame([(7, "a", 1), (8, "b", 2)], "id bigint, name string, primary_role_id bigint")
    places = spark.createDataFrame([], "id bigint, address string")
    ids = spark.createDataFrame([(2,)], "candidate_id bigint")
    rows = C.candidate_card(users, profiles, sel, skills, places, candidate_ids=ids).collect()
    assert len(rows) == 1 and rows[0].candidate_id == 2
    assert [(s.name, s.primary_role_id) for s in rows[0].skills] == [("b", 2)]
    assert rows[0].places == [None] and rows[0].selected_places == [None]
    assert [(r.role_id, r.name) for r in rows[0].roles] == [(None, None)]


def test_bridge_walk_inner_and_outer(spark):
    parents = spark.createDataFrame([(1,), (2,)], "id bigint")
    bridge = spark.createDataFrame([(1, 10), (1, 10), (1, 99)], "parent_id bigint, target_id bigint")
    targets = spark.createDataFrame([(10, "x")], "id bigint, name string")
    inner = N.bridge_walk(parents, "id", bridge, "parent_id", "target_id", targets.withColumnRenamed("id", "tid"), "tid")
    assert sorted((r.id, r.name) for r in inner.collect()) == [(1, "x"), (1, "x")]
    outer = N.bridge_walk(parents, "id", bridge, "parent_id", "target_id", targets.withColumnRenamed("id", "tid"), "tid", how="left")
    assert sorted(((r.id, r.name) for r in outer.collect()), key=repr) == sorted([(1, "x"), (1, "x"), (1, None), (2, None)], key=repr)


def test_candidate_card_accepts_a_list_of_ids(spark):
    users = spark.createDataFrame([_user(1), _user(2), _user(3)], USERS)
    profiles = spark.createDataFrame([], "id bigint, headline string")
    sel = spark.createDataFrame([], "id bigint, candidate_id bigint, skill_id bigint, created_at timestamp_ntz")
    skills = spark.createDataFrame([], "id bigint, name string, primary_role_id bigint")
    places = spark.createDataFrame([], "id bigint, address string")
    rows = C.candidate_card(users, profiles, sel, skills, places, candidate_ids=[3, 1]).collect()
    assert sorted(r.candidate_id for r in rows) == [1, 3]


def test_jobs_concept_with_link_tables(spark):
    new = dt.datetime(2026, 12, 30)
    jobs = spark.createDataFrame([(1, 10, 100, 5, 1, new), (2, 10, None, None, 1, new)],
                                 "id bigint, company_id bigint, place_id bigint, bucket_id bigint, primary_role_id bigint, created_at timestamp_ntz")
    empty_events = spark.createDataFrame([], "id bigint, type string, target_id string, data string, created_at timestamp_ntz")
    companies = spark.createDataFrame([(10, "Acme")], "id bigint, name string")
    places = spark.createDataFrame([(100, "Here")], "id bigint, address string")
    users = spark.createDataFrame([(7, "Employer", 100, 1), (8, "Employer", None, None)], "id bigint, type string, place_id bigint, locale_id bigint")
    offers = spark.createDataFrame([], "id bigint, job_id bigint, created_at timestamp_ntz")
    skills = spark.createDataFrame([(1, "Sql"), (2, "Rust")], "id bigint, name string")
    src = J.JobSources(
        jobs=jobs, activities=empty_events, companies=companies, places=places, users=users, offers=offers, skills=skills,
        roles=spark.createDataFrame([(5, "Backend")], "id bigint, name string"),
        locales=spark.createDataFrame([(1, "en")], "id bigint, code string"),
        employer_jobs=spark.createDataFrame([(1, 1, 7), (2, 1, 8), (3, 1, 99)], "id bigint, job_id bigint, employer_id bigint"),
        jobs_skills=spark.createDataFrame([(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 42)], "id bigint, job_id bigint, skill_id bigint"),
        jobs_optional_skills=spark.createDataFrame([], "id bigint, job_id bigint, skill_id bigint"),
        normalized_skills=spark.createDataFrame([("SQL",)], "name string"),
    )
    rows = {r.id: r for r in J.concept_jobs(src, dt.date(2027, 1, 1)).collect()}
    one = rows[1]
    assert one.company.name == "Acme" and one.bucket.name == "Backend" and one.place.address == "Here"
    assert [(e.id, e.place is not None, e.locale is not None) for e in one.employer] == [(7, True, True), (8, False, False)]
    assert [(s.id, s.normalized_name, s.name) for s in one.required_skills] == [(1, "sql", "Sql"), (1, "sql", "Sql"), (2, None, "Rust")]
    assert one.optional_skills is None
    assert rows[2].employer is None and rows[2].bucket is None and rows[2].required_skills is None


def test_candidate_concept_with_every_child_table(spark):
    from marketnest.plans import search as S
    from marketnest.sources import schemas
    t = dt.datetime(2026, 6, 1)
    users = spark.createDataFrame([_user(1, profile_id=None), _user(2)], USERS)

    def empty(schema):
        return spark.createDataFrame([], schema)

    src = C.CandidateSources(
        users=users, profiles=empty(schemas.CANDIDATE_PROFILES), places=empty(schemas.PLACES), markets=empty(schemas.MARKETS),
        employments=empty(schemas.EMPLOYMENTS), offers=empty(schemas.OFFERS), memberships=empty(schemas.AUCTION_MEMBERSHIPS),
        skill_selections=empty(schemas.CANDIDATE_SKILL_SELECTIONS), skills=empty(schemas.SKILLS),
        educations=spark.createDataFrame([(1, "U1", "BSc", 2010, 1, t, t, None, None), (2, "U2", None, 2015, 1, t, t, None, None)],
                                         schemas.EDUCATIONS),
        answers=spark.createDataFrame([(1, 1, "consulting", "y", t, t)], schemas.MATCHING_ANSWERS),
        questions=spark.createDataFrame([(5, 900, 1, "q?", "open", "question")], schemas.CANDIDATE_QUESTIONS),
        responses=spark.createDataFrame([(1, 5, "a!", "sent"), (2, 5, "b!", "sent")], schemas.QUESTION_RESPONSES),
        favorites=spark.createDataFrame([(1, 1, 901, 30), (2, 1, 900, 31)], schemas.COMPANY_FAVORITES),
        shortlistings=spark.createDataFrame([(1, 1, 70), (2, 1, 60), (3, 1, 60)], schemas.SHORTLISTINGS),
        hidden_companies=spark.createDataFrame([(1, 1, 3)], schemas.CANDIDATE_HIDDEN_COMPANIES),
        employer_hides=spark.createDataFrame([(1, 1, 900)], schemas.EMPLOYER_HIDES),
        role_selections=spark.createDataFrame([(1, 1, 4, "2-4"), (2, 1, 99, None)], schemas.CANDIDATE_ROLE_SELECTIONS),
        roles=spark.createDataFrame([(4, "Backend", 2, t, t, "backend")], schemas.ROLES),
        place_selections=spark.createDataFrame([(1, 1, 11, None, t, t)], schemas.PLACE_SELECTIONS),
    )
    doc = {r.candidate_id: r for r in C.concept_candidates(src).collect()}
    one, two = doc[1], doc[2]
    assert [e.university for e in one.educations] == ["U1", "U2"]
    assert [(r.message, r.response_message) for r in one.responses] == [("q?", "a!"), ("q?", "b!")]
    assert [(f.employer_id, f.company_id) for f in one.favorites] == [(900, 31), (901, 30)]
    assert one.shortlistings_job_ids == [60, 60, 70]
    assert one.candidate_hidden_company_ids == [3] and one.hidden_by_employer_ids == [900]
    assert [b and (b.bucket_id, b.name) for b in one.buckets] == [(4, "Backend"), None]
    assert [p.place_id for p in one.place_selections] == [11]
    assert two.educations is None and two.responses is None and two.buckets == [None] and two.place_selections == [None]
    search = {r.candidate_id: r for r in S.candidate_search_document(C.concept_candidates(src), dt.date(2027, 1, 1)).collect()}
    assert search[1].education_summary == "U2" and search[1].open_to_consulting is True
    assert search[1].favorited_by_company_ids == [31, 30]
    assert search[2].education_summary is None and search[2].favorited_by_company_ids == []


def test_employer_concept_with_every_child_table(spark):
    from marketnest.plans import employers as E
    from marketnest.sources import schemas
    t = dt.datetime(2026, 6, 1)
    users = spark.createDataFrame([_user(900, "Employer", profile_id=1, company_id=10, place_id=100),
                                   _user(901, "Employer", company_id=99)], USERS)
    src = E.EmployerSources(
        users=users,
        companies=spark.createDataFrame([(10, "Acme")], "id bigint, name string"),
        places=spark.createDataFrame([(100, "Here")], "id bigint, address string"),
        offers=spark.createDataFrame([(3, 900), (1, 900)], "id bigint, employer_id bigint"),
        profiles=spark.createDataFrame([(1, "Head of hiring", t, t)], schemas.EMPLOYER_PROFILES),
        hides=spark.createDataFrame([(1, 5, 900), (2, None, 900)], schemas.EMPLOYER_HIDES),
        questions=spark.createDataFrame([(7, 900, 5, "q?", "open", "question")], schemas.CANDIDATE_QUESTIONS),
        responses=spark.createDataFrame([(1, 7, "a!", "sent")], schemas.QUESTION_RESPONSES),
    )
    rows = E.concept_employers(src).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.employer_id == 900 and r.company.name == "Acme" and r.profiles.title == "Head of hiring"
    assert r.hidden_candidates == [None, 5] and r.offer_ids == [1, 3]
    assert [(x.sender_id, x.candidate_id, x.response_message) for x in r.responses] == [(900, 5, "a!")]
    assert [p.address for p in r.places] == ["Here"]
