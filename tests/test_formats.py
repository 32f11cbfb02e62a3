"""CSV files that name their columns in the first line."""

from ledgerline.sources.formats import read_csv_with_header


def test_header_names_the_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,score\n"Lee, ""A""",0.5\nKim,\n')
    text = read_csv_with_header(spark, str(tmp_path))
    assert text.columns == ["name", "score"]
    assert {tuple(r) for r in text.collect()} == {('Lee, "A"', "0.5"), ("Kim", None)}
    typed = read_csv_with_header(spark, str(tmp_path), "name string, score double")
    assert {tuple(r) for r in typed.collect()} == {('Lee, "A"', 0.5), ("Kim", None)}
