"""Sheet readers and split tables: exact round trips through CSV."""

import os
from dosewise.operators.merge import resolve_substitutions
from dosewise.sources.sheets import merge_split_tables, read_crosswalk_csv, read_sheet, read_substitutions_csv


def test_substitution_sheet_round_trip(spark, scratch):
    path = os.path.join(scratch, "subs.csv")
    with open(path, "w") as f:
        f.write("Code,Merge code,Really equivalent?,formulation,alternative_formulation\n")
        f.write("0101010A0AAAAAA,0101010A0AAABAB,Y,Tablet,Capsule\n")
        f.write(" 0101010A0AAABAB\t,0101010A0AAACAC,Y,Tablet,Capsule\n")
        f.write("0202020B0AAAAAA,0202020B0AAABAB,N,Tablet,\n")
    subs = read_substitutions_csv(spark, path, {"Code": "source_code", "Merge code": "code_to_merge",
                                                "Really equivalent?": "really_equivalent"})
    assert [r.row_id for r in subs.orderBy("row_id").collect()] == [1, 2, 3]
    accepted = [(r.row_id, r.source_code, r.code_to_merge) for r in resolve_substitutions(subs).collect()]
    assert accepted == [(1, "0101010A0AAAAAA", "0101010A0AAABAB")]


def test_crosswalk_round_trip(spark, scratch):
    path = os.path.join(scratch, "crosswalk.csv")
    rows = [("0101010A0AAAAAA", "x", "y", "z", "21000000000000101"),
            ("0101010A0AAABAB", "x", "y", "z", "21000000000000102")]
    with open(path, "w") as f:
        f.write("BNF Code,a,b,c,dm+d id\n")
        f.writelines(",".join(r) + "\n" for r in rows)
    got = [tuple(r) for r in read_crosswalk_csv(spark, path).orderBy("row_id").collect()]
    assert got == [(1, "0101010A0AAAAAA", 21000000000000101), (2, "0101010A0AAABAB", 21000000000000102)]


def test_rows_are_numbered_through_all_files(spark, scratch):
    """A later file that is larger than the first ones is still last, and a cell may hold a line break."""
    number = 0
    for name, rows in (("a", 2), ("b", 1), ("c", 3000), ("d", 5)):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write("code,note\n")
            for _ in range(rows):
                number += 1
                f.write(f'" {number}\t","two\nlines"\n')
    got = read_sheet(spark, scratch, {0: "code", "missing": "none"}).orderBy("row_id").collect()
    assert [(r.row_id, r.code, r.none) for r in got] == [(i, f" {i}\t", None) for i in range(1, number + 1)]


def test_merge_split_tables(spark):
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([("y", 2, 7)], "name string, id long, extra long")
    merged = merge_split_tables([a, b])
    assert merged.columns == ["id", "name", "extra"]
    assert sorted(map(tuple, merged.collect())) == [(1, "x", None), (2, "y", 7)]
