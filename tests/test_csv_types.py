"""Types found in CSV files without a schema, with one odd field among many rows."""

import pytest

from patronage.sources.csv_io import csv_types, read_untyped_csv


@pytest.fixture
def folder(tmp_path):
    header = "id,big,gap,real,flag,day,late,none,text"
    rows = [f'{i},{i},{i},{i}.5,{"true" if i % 2 else "False"},2024-01-0{i % 9 + 1},{i},,"a, ""b"""' for i in range(3000)]
    rows[1700] = '1700,9223372036854775808,NA,-1e-3,true,2024-01-01,x7,NaN,"NA "'
    for part in range(3):
        (tmp_path / f"part-{part}.csv").write_text("\n".join([header, *rows[part::3]]) + "\n")
    return str(tmp_path)


def test_one_field_decides(spark, folder):
    types = csv_types(spark, folder)
    found = {r["column_name"]: (r["position"], r["n_missing"], r["data_type"]) for r in types.collect()}
    assert found == {
        "id": (1, 0, "bigint"), "big": (2, 0, "double"), "gap": (3, 1, "double"), "real": (4, 0, "double"),
        "flag": (5, 0, "boolean"), "day": (6, 0, "string"), "late": (7, 0, "string"), "none": (8, 3000, "double"), "text": (9, 0, "string"),
    }
    table = read_untyped_csv(spark, folder, types)
    assert [t for _, t in table.dtypes] == [v[2] for v in found.values()]
    row = table.where("id = 1700").first()
    assert (row["gap"], row["real"], row["flag"], row["late"], row["text"]) == (None, -0.001, True, "x7", "NA ")
    assert table.where("text = 'a, \"b\"'").count() == 2999


def test_header_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n")
    assert [(r["n_rows"], r["data_type"]) for r in csv_types(spark, str(tmp_path)).collect()] == [(0, "double")] * 2
