"""Merged person keys against plain Python, and the tables written with them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from cohortlens import jobs
from cohortlens.plans import person_merge
from cohortlens.sources.tables import Warehouse
from helpers import bag, spark_bag


def plain_masters(pairs) -> dict[int, int]:
    """Smallest key of each person, by spreading it along shared ids until nothing changes."""
    master, keys_of = {key: key for key, _ in pairs}, defaultdict(set)
    for key, person_id in pairs:
        keys_of[person_id].add(key)
    changed = True
    while changed:
        changed = False
        for keys in keys_of.values():
            least = min(master[k] for k in keys)
            changed |= any(master[k] != least for k in keys)
            master.update(dict.fromkeys(keys, least))
    return master


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_keys_and_tables_row_by_row(spark, data_root, name):
    base = f"{data_root}/{name}"
    found = jobs.person_key_merge(spark, base)
    before, after = Warehouse.load(spark, base), jobs.with_merged_persons(spark, base)
    rows = {t: [tuple(r) for r in before.table(t).collect()] for t in person_merge.MERGED}
    merged = {t: [tuple(r) for r in after.table(t).collect()] for t in person_merge.MERGED}

    master = plain_masters({(r[0], r[1]) for r in rows["dim_person"]})
    keys = {r[0] for table in rows.values() for r in table}
    master = {k: master.get(k, k) for k in keys}
    size = Counter(master.values())
    linked = {k for k in keys if size[master[k]] > 1}
    assert linked
    assert spark_bag(found)[1] == bag((k, master[k], size[master[k]]) for k in keys)

    for table in ("fact_enrollments", "fact_course_enrollments"):
        assert bag(merged[table]) == bag((master[r[0]], *r[1:]) for r in rows[table])
    for table in ("dim_person", "mv_first_enroll"):
        assert bag(r for r in merged[table] if r[0] not in linked) == \
            bag(r for r in rows[table] if r[0] not in linked)

    earliest, known = {}, {}
    for key, institution, first, first_known, _ in rows["mv_first_enroll"]:
        if key in linked:
            place = master[key], institution
            earliest[place] = min(first, earliest.get(place, first))
            known[place[0]] = min(first_known, known.get(place[0], first_known))
    assert bag(r[:4] for r in merged["mv_first_enroll"] if r[0] in linked) == \
        bag((*place, first, known[place[0]]) for place, first in earliest.items())
    spans = defaultdict(list)
    for r in merged["dim_person"]:
        if r[0] in linked:
            spans[r[0]].append((r[2], r[3]))
    for versions in map(sorted, spans.values()):
        assert versions[-1][1] == 9999
        assert all(a[1] + 1 == b[0] for a, b in zip(versions, versions[1:], strict=False))
    assert person_merge.linked_keys(after.dim_person).isEmpty()


def test_long_chains_of_shared_ids_are_one_person(spark):
    chain = [(k, f"id{i}") for i in range(40) for k in (i * 7 % 41, (i + 1) * 7 % 41)]
    persons = spark.createDataFrame([*chain, (90, None), (91, None), (92, "alone"), (92, "alone")],
                                    "person_key long, hei_person_id string")
    found = {tuple(r) for r in person_merge.linked_keys(persons).collect()}
    assert found == {(k, 0, 41) for k in range(41)}
