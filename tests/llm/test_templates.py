from tests.llm.helpers import documents
from vellum.llm.templates import without_repeated_lines


def left(spark, texts):
    return [r.text for r in sorted(without_repeated_lines(documents(spark, texts)).collect())]


def test_recurring_lines_stay_in_their_first_document(spark):
    texts = [f"own line number {'abcde'[k]}\nall rights are reserved\n\nends here {'vwxyz'[k]} now" for k in range(5)]
    assert left(spark, texts) == [texts[0]] + [t.replace("all rights are reserved\n", "") for t in texts[1:]]


def test_two_documents_are_not_enough(spark):
    texts = ["this line is shared by two"] * 2 + ["another line that stands alone"]
    assert left(spark, texts) == texts


def test_fields_with_digits_and_one_other_field_are_generalised(spark):
    posted = [f"posted on 2024-01-0{k} by user{k}" for k in range(4)]
    assert left(spark, posted) == [posted[0], "", "", ""]
    line = "dear reader please write to our office in {} if you have any further questions about this"
    towns = [line.format(town) for town in ("Rome", "Oslo", "Lima", "Bonn")]
    assert left(spark, towns) == [towns[0], "", "", ""]


def test_lines_that_only_start_alike_stay(spark):
    texts = [" ".join(["it", "was"] + [f"{a}{b}" for b in "abcdefghijklmn"]) for a in "pqrst"]
    assert left(spark, texts) == texts


def test_repeats_inside_one_document_stay(spark):
    texts = ["the same words again\n" * 9, "something quite different here"]
    assert left(spark, texts) == texts


def test_rows_of_figures_are_not_repeats_of_each_other(spark):
    rows = ["2019 45 67", "7 8 9", "1 2 3", "a1 | b2 | c3", "New York 12 45", "New York 7 31", "New York 9 80"]
    wide = [" ".join(str(k * n) for n in range(1, 16)) + " EUR" for k in range(1, 5)]
    assert left(spark, rows + wide) == rows + wide
    assert left(spark, ["7 8 9"] * 3) == ["7 8 9", "", ""]
