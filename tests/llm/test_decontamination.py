import pyarrow as pa
import pytest

from panelcast.llm import decontamination

#: Made-up benchmark questions.
QUESTION = "A farmer called Anna sells 12 apples to Boris and then Anna buys 5 kg of flour for the same 12 coins at the market"
OTHER = "Which of the seven listed rivers flows through the largest number of countries before it reaches the open sea"
FILLER = "Plain words about nothing in particular that fill the page before anything else is said here. "


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, OTHER), (4, None), (5, "too short"), (6, "")], "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    changed = QUESTION.replace("Anna", "Clara").replace("Boris", "David").replace("12", "40").replace("5 kg", "7 lb")
    rows = [
        (10, FILLER + QUESTION + ". " + FILLER),
        (11, FILLER + changed),
        (12, FILLER + changed.replace("same 40", "same 41")),  # one value of the question became two
        (13, FILLER * 3),
        (14, FILLER * 2000 + OTHER.upper()),
        (15, None),
        (16, ""),
        (17, QUESTION + " " + OTHER),
        (18, " ".join(QUESTION.split()[:9])),
        (None, OTHER),
        (10, FILLER + QUESTION + ". " + FILLER),
    ]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, item_id string, row int")


@pytest.mark.parametrize("block_bytes", [100, 8 << 20])
def test_finds_changed_questions_with_agreeing_slots(docs, benchmark, block_bytes):
    got = decontamination.contaminated(docs, benchmark, block_bytes=block_bytes).collect()
    want = [(10, 1, True), (10, 1, True), (11, 1, False), (14, 2, True), (17, 1, True), (17, 2, True), (None, 2, True)]
    assert sorted(((r.doc_id, r.item_id, r.verbatim) for r in got), key=str) == sorted(want, key=str)


def test_keeps_clean_documents_with_all_columns(docs, benchmark):
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [12, 13, 15, 16, 18]
    assert decontamination.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.without_benchmark(docs.limit(0), benchmark).count() == 0


def found(question, *texts):
    """For each text: None if the question is not found, else whether verbatim."""
    got = {row: verbatim for row, _, _, verbatim in decontamination.Questions([(1, question)], decontamination.WINDOW).found(pa.array(texts), 0.6)}
    return [got.get(i) for i in range(len(texts))]


def test_judges_each_occurrence_by_its_own_values():
    changed = QUESTION.replace("12", "40").replace("5 kg", "7 lb")
    torn = changed.replace("same 40", "same 41")
    assert found(QUESTION, f"{QUESTION}. {changed}", f"{FILLER}{changed}. {FILLER}{changed.replace('40', '90')}", f"{torn}. {torn}") == [True, False, None]
    twice = "the red shop sells fresh apples for 5 coins and then the red shop sells fresh apples for 9 coins"  # made up: one window with two values
    assert found(twice, twice, twice.replace("5", "6").replace("9", "3"), twice.replace("then the red", "then the old red")) == [True, False, True]


@pytest.mark.parametrize("question", ["Solve 3x + 5 = 20 for x", "Convert 45 km to m", "Compute 17 * 23", "Add 3, 5, 8, 13, 21, 34, 55, 89 and 144, then subtract 7, 9 and 11"])
def test_finds_exact_copies_with_few_literal_words(question):
    changed = question.replace("5", "6").replace("7", "8")
    assert found(question, question, f"{FILLER}\n{question}.\n{FILLER}", changed, FILLER) == [True, True, None, None]


def test_finds_the_shortest_items_only_as_sentences():
    assert found("too short", "This is too short to matter.", "Too short!", "It was late. Too short. Next") == [None, True, True]


def test_finds_names_at_sentence_starts_and_copies_in_another_case():
    apples = "Anna has 12 apples. Anna gives 5 to Boris. Anna then eats 3. How many apples are left?"  # made up
    renamed = apples.replace("Anna", "Clara")
    assert found(apples, renamed, f"{FILLER}{renamed.replace('12', '15')} {FILLER}", renamed.replace("Clara then", "David then")) == [False, False, None]
    assert found(apples, apples.lower(), apples.upper(), apples.upper().replace("12", "15")) == [True, True, False]
    assert found(QUESTION, QUESTION.lower(), QUESTION.upper()) == [True, True]
    trains = "Trains leave Paris at 5 and reach the coast of the sea at 9"  # made up
    assert found(trains, "Suppose trains leave London at 6 and reach the coast of the sea at 8") == [False]
