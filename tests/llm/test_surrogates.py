"""All personal data here is made up for the tests."""

import re

from tests.llm.helpers import documents
from vellum.llm.surrogates import (KINDS, TITLES, _TITLE, _TITLE_START, _patterns, permuted, replaced, surrogate,
                                   with_surrogates)

KEY = b"test"


def test_surrogates_keep_type_and_format():
    changed, count = replaced("Card 4111-1111-1111-1111, IBAN DE89 3704 0044 0532 0130 00, host 10.20.30.40, a.b7@mail.org", 2, KEY)
    assert count == 4
    card, iban, host, mail = (part.split(" ", 1)[1] if k < 3 else part for k, part in enumerate(changed.split(", ")))
    digits = [int(c) for c in card if c.isdigit()]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0 and card[4::5] == "---"
    number = iban.replace(" ", "")
    assert iban[:2] == "DE" and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    assert all(0 <= int(part) < 256 for part in host.split("."))
    assert mail.endswith(".org") and mail[1] == "." and mail[3].isdigit()


def test_distinct_values_stay_distinct_and_notation_does_not_matter():
    numbers = [f"{k:03d}-12-3456" for k in range(1000)]
    assert len({surrogate(n, "ssn", KEY) for n in numbers}) == 1000
    assert sorted(permuted(k, 77, KEY, "x") for k in range(77)) == list(range(77))
    plain, dashed = (surrogate(n, "phone", KEY) for n in ("415 555 0199", "415-555-0199"))
    assert plain == dashed.replace("-", " ") != "415 555 0199"
    assert surrogate("415 555 0199", "phone", b"other") != plain


def test_names_match_gender_and_script_without_collisions(spark):
    women = [f"Mrs {a}{b}a Stone" for a in ("An", "Ber", "Cla", "Do", "El") for b in "bdfgklmnprst"]
    texts = women + ["Mr. Tom Stone met Mrs Stone", "Госпожа Анна Иванова", "no one here", None]
    got = [r.text for r in sorted(with_surrogates(documents(spark, texts), KEY).collect())]
    assert len(set(got[:60])) == 60
    family = got[0].split()[2]
    assert all(t.split()[1].endswith("a") and t.split()[2] == family != "Stone" for t in got[:60])
    man = got[60].split()
    assert man[0] == "Mr." and man[1].endswith("n") and man[2] == man[5] == family
    assert all("а" <= c.lower() <= "я" for c in got[61].replace(" ", ""))
    assert got[62:] == ["no one here", None]


def test_ordinary_numbers_stay():
    text = "order 1234567812345678 of 2024-01-02, 3.14159, version 1.2.3, 999.1.2.3 and 12-34"
    assert replaced(text, 2, KEY) == (text, 0)


def test_whole_names_and_later_mentions():
    text = replaced("Mrs Anna Maria Keller called. Keller said no, and KELLER's brother too. Anna left.", 2, KEY)[0]
    words = text.replace(".", "").replace(",", "").split()
    assert not {"Anna", "Maria", "Keller", "KELLER's"} & {*words}
    assert words[3] == words[5] and words[9] == words[3].upper() + "'s" and words[-2] == words[1]
    smith, other = (replaced(f"Mr {letter}. Smith and Herr von Berg", 2, KEY)[0].split() for letter in "JK")
    assert smith[1] not in ("J.", other[1]) and smith[2] == other[2] != "Smith" and smith[5] == "von" and smith[6] != "Berg"


def test_a_neutral_title_keeps_the_gender_told_elsewhere():
    first, later = replaced("Mrs Ingrid Keller came. Dr Ingrid Keller spoke.", 2, KEY)[0].split(". ")
    assert first.split()[1] == later.split()[1] and later.split()[1].endswith("a")
    assert replaced("Dr Anna Keller", 2, KEY)[0].split()[1] == replaced("Mrs Anna Keller", 2, KEY)[0].split()[1]


def test_numbers_are_found_however_they_start():
    numbers, *_ = _patterns()
    each = {kind: re.compile(pattern, re.A) for kind, pattern in KINDS.items() if kind != "email"}
    samples = ["10.0.0.7", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "4111 1111 1111 1111", "123-45-6789",
               "+49 30 1234567", "(030) 123-4567", "030 1234567", "5551234567", "", "AB", "+", "(", "É1", "x123-45-6789"]
    assert {m.lastgroup for m in map(numbers.search, samples) if m} == {*each}
    for sample in samples:
        for text in (sample, f"A{sample}", f"no {sample}.", f"({sample})", f"+{sample}", f"é{sample}é", f"1 {sample}"):
            found = numbers.search(text)
            first = min(((m.start(), k, kind) for k, kind in enumerate(each) if (m := each[kind].search(text))), default=None)
            assert (found and (found.start(), found.lastgroup)) == (first and (first[0], first[2])), text


def test_every_title_passes_the_filter_of_titled_texts(spark):
    texts = [f"{before}{title} Stone" for titles in TITLES.values() for title in titles for before in ("", "to ", "(")]
    docs = documents(spark, [*texts, "Stone", "mr Stone", "XMr Stone", "", None])
    assert docs.where(docs.text.rlike(_TITLE_START + _TITLE)).count() == len(texts)


def test_phone_numbers_in_any_grouping():
    for phone in ("+4915112345678", "+49 30 1234567", "5551234567", "+33 1 23 45 67 89", "030 1234567", "+1 (017) 555-7713",
                  "01 23 45 67 89", "+49 (0)30/1234567"):
        text, count = replaced(f"call {phone}, please", 2, KEY)
        assert count == 1 and phone not in text, phone
        assert [c for c in text if not c.isdigit()] == [c for c in f"call {phone}, please" if not c.isdigit()]
    assert surrogate("+4915112345678", "phone", KEY) == surrogate("+49 151 12345678", "phone", KEY).replace(" ", "")


def test_clashing_column_and_empty_table(spark):
    docs = documents(spark, ["Mr Stone"]).selectExpr("*", "'own' n_replaced", "1 row", "2 new")
    assert with_surrogates(docs, KEY).first().n_replaced == 1
    assert with_surrogates(docs.where("false"), KEY).columns == docs.drop("n_replaced").columns + ["n_replaced"]
