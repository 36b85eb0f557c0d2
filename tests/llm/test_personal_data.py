"""Phone numbers in formats that no labelled example has. All numbers are made up for the test."""

import random

from ledgerlens.llm import personal_data

FORMATS = ("0### ######", "(0###) #######", "(0###) ######", "0###/######", "0###-#######", "0## #### ####", "0### #######")
OTHERS = ("sold 345678 units", "in 1997 345678 people", "(2021) 45 pages", "v2.10.3 of 12", "chapter 7 has 123456 words", "2023-11-02 12:00:01 start",
          "120000 150000 180000", "12.345.678 people", "item 00123 left", "007 agent 1234", "on 03.04.2021 at 09:15", "a1b2 123456 c3")


def test_phone_numbers_in_formats_not_seen_are_found_whole():
    draw, model = random.Random(7), personal_data.train()
    assert not {personal_data.shape(f.replace("#", "1")) for f in FORMATS} & {
        personal_data.shape(personal_data.read_example(e)[0][s:t]) for e in personal_data.LABELLED_EXAMPLES for _, s, t in personal_data.read_example(e)[1]}
    found = total = 0
    for form in FORMATS:
        for before, after in (("please use ", " for that"), ("", ""), ("Büro: ", ", danke")):
            number = "".join(str(draw.randint(1, 9)) if c == "#" else c for c in form)
            spans = personal_data.all_spans([before + number + after], model)[0]
            found += spans == [("phone", len(before), len(before + number), False)]
            total += 1
    assert found >= 0.95 * total
    assert [t for t in OTHERS if personal_data.all_spans([t], model)[0]] == []


def test_phone_numbers_beside_what_the_patterns_find():
    model = personal_data.train()
    for text in ("at 10.2.33.4 0171 234567 here", "at (286) 555-5136 82.46.202.22 here"):
        assert sorted(s[0] for s in personal_data.all_spans([text], model)[0]) == ["ip", "phone"]
        assert not any(map(str.isdigit, personal_data.redact(text, personal_data.all_spans([text], model)[0])))
