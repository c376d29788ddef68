"""Members with several ids against a comparison of all pairs."""

import random

from tessera.operators.same_person import same_people

SCHEMA = "user_id bigint, first_name string, last_name string, dob string, city string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def all_pairs(rows):
    usable = [(u, f"{f.strip()} {n.strip()}".lower(), d) for u, f, n, d, _ in rows if u is not None and f and f.strip() and n and n.strip() and d]
    person = {u: u for u, _, _ in usable}
    matches = [(a, b) for a, m, d in usable for b, n, e in usable if a < b and d == e and 5 * edits(m, n) <= max(len(m), len(n))]
    changed = True
    while changed:
        changed = False
        for a, b in matches:
            least = min(person[a], person[b])
            changed |= person[a] != least or person[b] != least
            person[a] = person[b] = least
    return sorted((u, person[u]) for u in {u for pair in matches for u in pair})


def found(spark, rows):
    return sorted(tuple(r) for r in same_people(spark.createDataFrame(rows, SCHEMA)).collect())


def test_equals_all_pairs_with_many_on_one_birth_date(spark):
    rng = random.Random(5)
    rows = []
    for user in range(600):
        name = list(rng.choice(["Anna", "Jo", "Maximilian", "Zoë", "李", "Bartholomew"]) + "|" + rng.choice(["Lee", "O", "Featherstonehaugh", "Núñez", "Smithson"]))
        for _ in range(rng.choice([0, 1, 2, 3, 4, 6])):
            at = rng.randrange(len(name))
            if name[at] != "|":
                name[at] = rng.choice(["", "x", "é", name[at] + "q", "𝒜"])
        first, last = "".join(name).split("|")
        rows.append((rng.randrange(500), first, last, rng.choice(["1/1/1970"] * 3 + ["2/3/1981", "7/9/1990"]), None))
    got = found(spark, rows)
    assert got == all_pairs(rows)
    assert len({p for _, p in got}) > 5


def test_unusable_rows_match_nothing(spark):
    # Made-up profiles: only the first two are one person.
    rows = [
        (9, " Maria ", "Lopez", "3/7/1985", "x"),
        (4, "maria", "Lopes", "03/07/1985", None),
        (5, "maria", "Lopez", "2/30/1961", None),
        (6, "maria", "Lopez", None, None),
        (7, None, "Lopez", "3/7/1985", None),
        (8, "Maria", " ", "3/7/1985", None),
        (None, "Maria", "Lopez", "3/7/1985", None),
        (4, "maria", "Lopes", "03/07/1985", None),
    ]
    assert found(spark, rows) == [(4, 4), (9, 4)]
    assert found(spark, []) == []
