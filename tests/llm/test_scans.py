"""Secret scans and benchmark decontamination against plain searches."""

import re
import zlib

import pytest

from metrosense.llm import decontaminate, secrets

# Every credential here is made up for the test.
BODY = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
HEX = "0123456789abcdef0123456789"


def secrets_of(text):
    return secrets.find_spans(text, secrets.keyword_automaton())


@pytest.mark.parametrize("text", [
    'token = "abcdef12"', "PassWord: short", "password: token: abcdef", "token=secret=abcdefgh", f"x{HEX}G", "AKIA" + "A" * 16,
    "AKIA" + "A" * 15, "ABC" + HEX, "api_key='zzzzzz' apikey=yyyyyy", "ſecret=abcdefg", "İ token=abcdefg", "deadbeef" * 2])
def test_base_kinds_equal_a_search_from_left_to_right(text):
    lowered = secrets.ascii_lower(text)
    want = [(m.start(), m.end(), "assign") for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", lowered) if len(m[2]) >= 6]
    want += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    want += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert sorted(secrets_of(text)) == sorted(want)


def test_only_tokens_with_a_right_checksum_count():
    good = "ghp_" + BODY + secrets.crc_base62(BODY)
    assert secrets_of(f"see {good}.") == [(4, 4 + len(good), "github")]
    assert secrets_of("see " + good[:-1] + ("0" if good[-1] != "0" else "1")) == []
    value = 0
    for digit in secrets.crc_base62(BODY):
        value = value * 62 + secrets.BASE62.index(digit)
    assert value == zlib.crc32(BODY.encode())


def test_redaction_leaves_nothing_to_find(spark, odd_docs):
    text = f'a token = "abcdef12" and {HEX}'
    assert secrets_of(secrets.redact(text, secrets_of(text))) == []
    assert [r.text for r in secrets.redact_secrets(odd_docs).orderBy("doc_id").collect()] == [
        r.text for r in odd_docs.orderBy("doc_id").collect()]
    assert secrets.scan_secrets(odd_docs).count() == 8 and secrets.scan_secrets(odd_docs.limit(0)).count() == 0


def test_windows_are_found_wherever_they_stand(spark, odd_docs):
    item = " ".join(f"w{i}" for i in range(15))
    bench = spark.createDataFrame([(1, item), (2, "word"), (3, None), (4, "...")], "item_id bigint, text string")
    text = "Before, " + item.upper().replace(" ", " - ") + " after"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100, text)], "doc_id bigint, text string"))
    for shard in (1, 10_000):  # one automaton for each item, or one for all
        found = {r.doc_id: r for r in decontaminate.find_contamination(docs, bench, shard_chars=shard).collect()}
        assert (found[100].n_words, found[100].n_hit, found[100].items) == (17, 15, ["1"])
        start, end = found[100].spans[0]
        assert text[start:end] == item.upper().replace(" ", " - ")
        assert found[3].items == ["2"] and found[0].n_words == 0 and found[7].n_hit == 0
    assert decontaminate.find_contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0
