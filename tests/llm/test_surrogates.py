import re

from faultscope.llm import surrogates

# All personal data here is made up for the test.
TEXT = "Write to for.43@mail7.example.com or FOR.43@MAIL7.EXAMPLE.COM, card 4491382641088554 from 49.77.50.248. Anna Schmidt called."


def test_surrogates_keep_kind_and_coreference(spark, odd_docs):
    docs = spark.createDataFrame([(1, TEXT, "x"), (2, "Again for.43@mail7.example.com!", "y"), (3, None, "z"), (4, "clean", "z")],
                                 "doc_id bigint, text string, surrogates string")
    rows = {r.doc_id: r for r in surrogates.replace_entities(docs, "k").collect()}
    new = rows[1].text
    for old in ("for.43@mail7", "FOR.43@MAIL7", "4491382641088554", "49.77.50.248", "Schmidt"):
        assert old not in new
    m = re.fullmatch(r"Write to ([a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com) or (\S+), card \d{16} from (\d+)\.\d+\.\d+\.\d+\. (\w+) [A-Z][a-z]{6} called\.", new)
    assert m and m[2] == m[1].upper() and int(m[3]) < 256 and m[4] in surrogates.GIVEN_NAMES[0]
    assert rows[2].text == f"Again {m[1]}!" and rows[3].text is None and rows[4].text == "clean" and rows[1].surrogates == "x"
    assert sorted(map(str, surrogates.replace_entities(odd_docs, "k").collect())) == sorted(map(str, odd_docs.collect()))
    assert surrogates.replace_entities(docs.limit(0), "k").count() == 0


def test_no_two_entities_share_a_surrogate(spark):
    entities = spark.range(400).selectExpr("concat(char(97 + id % 20), '@', char(97 + id div 20), '.de') entity")
    table = surrogates.surrogate_table(entities, "k").collect()
    assert len({r.surrogate for r in table}) == 400 and not {r.surrogate for r in table} & {r.entity for r in table}


def test_only_personal_numbers_change(spark):
    # Numbers made up for the test; the grouped cards are the usual test numbers.
    clean = ["on 2024-01-15 or 20240115", "pi is 3.14159265", "from 1990 - 2005", "Intro ........ 7\n3 ........ 7", "1990 1991 1992 1993 1994",
             "10 20 30 40 50 60", "4111 1111 1111 1112", "15.01.2024 12-30-2024", "a 0,12345678 b", "2024-01-15 10-20-30"]
    private = ["4111 1111 1111 1111", "3782-822463-10005", "+1 (017) 555-7713", "555-010-4477", "+49 30 1234567", "030 12345678", "06 12 34 56 78",
               "8 (999) 123-45-67", "9807915762804490", "123-45-6789", "DE89 3704 0044 0532 0130 00", "12345678"]
    rows = [(k, f"See {x} there") for k, x in enumerate(clean + private)] + [(99, "Tel. 612 345 678")]
    new = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    assert [x for k, x in enumerate(clean) if new[k] != rows[k][1]] == []
    for k, x in enumerate(private, len(clean)):
        assert re.fullmatch("See " + re.sub("[A-Z]", "[A-Z]", re.sub(r"\d", r"\\d", re.escape(x))) + " there", new[k]) and x not in new[k], (x, new[k])
    assert re.fullmatch(r"Tel\. \d{3} \d{3} \d{3}", new[99]) and new[99] != rows[-1][1]


def test_a_full_layout_grows(spark):
    entities = spark.range(90).selectExpr("concat(id div 10, ' - ', id % 10) entity")
    table = surrogates.surrogate_table(entities, "k").collect()
    assert len({r.surrogate for r in table}) == 90 and not {r.surrogate for r in table} & {r.entity for r in table}


def test_persons_keep_one_surrogate_by_any_name(spark):
    # Persons made up for the test.
    rows = [(1, "Michael Brown met Olivia Jones. Then Brown left, and Olivia stayed. Will it rain?"), (2, "Ask Dr. Ngozi Okafor. Okafor knows."),
            (3, "Name: Olu Adeyemi\nBest regards,\nXin Zhao"), (4, "Anna The End. The Brown bear."), (5, "Анна Смирнова и Смирнова, Will O'Neil's")]
    new = {r.doc_id: r.text for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string"), "k").collect()}
    word = r"([^\W\d_]+)"
    m = re.fullmatch(rf"{word} {word} met {word} {word}\. Then {word} left, and {word} stayed\. Will it rain\?", new[1])
    assert m and m[2] == m[5] != "Brown" and m[3] == m[6] != "Olivia" and m[1] in surrogates.GIVEN_NAMES[1] and m[4] != "Jones"
    m = re.fullmatch(rf"Ask Dr\. {word} {word}\. {word} knows\.", new[2])
    assert m and m[2] == m[3] != "Okafor" and m[1] != "Ngozi"
    assert re.fullmatch(rf"Name: {word} {word}\nBest regards,\n{word} {word}", new[3]) and not re.search("Olu|Adeyemi|Xin|Zhao", new[3])
    assert new[4] == rows[3][1]
    m = re.fullmatch(rf"{word} {word} и {word}, {word} \w'\w+'s", new[5])
    assert m and m[2] == m[3] != "Смирнова" and m[1] in surrogates.GIVEN_NAMES[2] and "Neil" not in new[5]


def test_places_and_papers_are_no_persons(spark):
    text = "From Victoria Station past Charlotte Airport to Jordan River. Grant Application and Florence Cathedral."
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert surrogates.replace_entities(docs, "k").first().text == text


def test_the_key_comes_from_the_caller(monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    assert surrogates.surrogate_key() != surrogates.surrogate_key()
    monkeypatch.setenv("SURROGATE_KEY", "made up")
    assert surrogates.surrogate_key() == "made up"
