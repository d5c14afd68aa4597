"""Differences between publications, on made-up documents."""

import json

from marketnest.plans.search_changes import document_changes, write_change_files
from marketnest.session import new_run_folder
from marketnest.sinks.exports import bulk_lines

DOCUMENT = "candidate_id long, name string, skills array<string>, visas map<string,string>, place struct<city:string,lat:double>, Zip string"
OLD = [(1, "Ann", ["a", None], {"us": "yes"}, ("Oslo", 1.5), None), (2, "Bo", None, None, None, None), (3, "Cy", ["a", "b"], None, None, "x"),
       (4, None, [], {"us": None}, (None, None), ""), (6, "Flo", None, None, None, None)]
NEW = [(1, "Ann", ["a", None], {"us": "yes"}, ("Oslo", 1.5), None), (3, "Cyd", ["b", "a"], None, None, None), (4, None, None, {"us": None}, (None, None), ""),
       (5, "Eve", None, None, None, None), (6, "Flo", None, None, None, None)]


def published(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT)


def test_changes(spark):
    found = document_changes(published(spark, OLD), published(spark, NEW))
    assert sorted(map(tuple, found.collect())) == [(2, "removed", None), (3, "changed", ["Zip", "name", "skills"]), (4, "changed", ["skills"]), (5, "new", None)]
    assert document_changes(published(spark, OLD), published(spark, OLD)).count() == 0


def apply(index, lines):
    """Load bulk lines into a dictionary, as a search index would."""
    lines = iter("\n".join(lines).split("\n"))
    for line in lines:
        (action, target), = json.loads(line).items()
        if action == "delete":
            del index[target["_id"]]
        else:
            index[target["_id"]] = json.loads(next(lines))
    return index


def test_change_files_bring_the_old_index_up_to_date(spark):
    old, new = published(spark, OLD), published(spark, NEW)
    whole = lambda docs: [r.value for r in bulk_lines(docs, "candidates", "candidate_id").collect()]
    path = write_change_files(document_changes(old, new), new, new_run_folder(spark, "change-files"))
    changes = [r.value for r in spark.read.text(path).collect()]
    assert apply(apply({}, whole(old)), changes) == apply({}, whole(new))
    assert sum('"delete"' in line for line in changes) == 1 and len(changes) == 7
