"""All credentials here are made up for the tests."""

import base64
import hashlib

from netsentry.llm.secret_scans import find_secrets, mask, masked, scan_secrets


def test_patterns_keep_long_matches_only():
    assert find_secrets('é Token = "abcdefghijkl" token=short') == [("assign", 2, 23)]
    assert find_secrets("token=secret:abcdefghijklmnop") == []
    assert find_secrets("AKIAABCDEFGHIJKLMN AKIASHORT") == [("access", 0, 18)]
    assert find_secrets(None) == find_secrets("") == []


def test_encoded_keys_need_consistent_lengths():
    body = b"\x02\x01\x00" + b"\x02\x10" + b"\x07" * 16 + b"\x02\x10" + b"\x09" * 16
    good = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    bad = base64.b64encode(b"\x30" + bytes([len(body) + 9]) + body).decode()
    assert [s[0] for s in find_secrets(good)] == ["der_key"]
    assert find_secrets(bad) == []


def made_up_key(size):
    body = b"\x02\x01\x00" + b"\x02\x81" + bytes([size]) + b"\xa7" * size + b"\x02\x10" + b"\x09" * 16
    return b"\x30\x81" + bytes([len(body)]) + body


def test_keys_are_found_in_every_layout():
    for size in (150, 151, 152):  # with none, one and two characters of padding
        code = base64.b64encode(made_up_key(size)).decode()
        lines = [code[i:i + 64] for i in range(0, len(code), 64)]
        for end in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
            for follows in ("-----END KEY-----", "next words", "Word\nand more", ""):
                before = "key:" + end
                text = before + end.join(lines) + end + follows
                span = (len(before), len(before + end.join(lines)))
                assert find_secrets(text) == [("der_key", *span)], (size, end, follows)
                assert mask(text) == before + "[secret]" + end + follows
    one = base64.b64encode(made_up_key(151)).decode().rstrip("=")
    assert len(find_secrets(one + "\n" + one)) == 2


def test_openssh_keys_end_where_they_say():
    field = lambda b: len(b).to_bytes(4, "big") + b
    for size in range(90, 93):
        key = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 51) + field(b"q" * size)
        code = base64.b64encode(key).decode()
        assert find_secrets(code + "\nnext words") == [("ssh_key", 0, len(code))]


def test_hex_keys_in_either_case():
    key = made_up_key(150).hex()
    assert find_secrets(key) == [("hex", 0, len(key)), ("der_key", 0, len(key))]
    assert [s for s in find_secrets(key.upper()) if s[0] == "der_key"] == [("der_key", 0, len(key))]


def test_keys_and_tokens_among_many_that_only_begin_like_one():
    # Made-up lines that open like a key of about 1,200 bytes and hold none.
    line = base64.b64encode(b"\x30\x82\x04\xa4\x02\x01\x00" + bytes(range(41))).decode()
    key = base64.b64encode(made_up_key(150)).decode()
    text = f"{line}\n" * 3000 + "eyJ" * 30000 + f"\n\n{key}"
    assert [s for s in find_secrets(text) if s[0] not in ("assign", "hex")] == [("der_key", text.index(key), len(text))]


def test_signed_tokens_need_an_algorithm():
    part = lambda s: base64.urlsafe_b64encode(s).decode().rstrip("=")
    assert [s[0] for s in find_secrets(part(b'{"alg":"HS256"}') + ".abc.def")] == ["signed_token"]
    assert find_secrets(part(b'{"a":"HS256"}') + ".abc.def") == []


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "0123456789abcdef", "y"), (1, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(map(tuple, scan_secrets(docs).collect()), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    digest = hashlib.sha256(b"hex:0:16").hexdigest()
    assert got == [(1, 0, 0, 0, empty, ""), (1, 0, 0, 0, empty, ""), (None, 0, 0, 1, digest, "hex:0:16")]
    assert scan_secrets(docs.limit(0)).count() == 0


def test_secrets_are_masked(spark):
    text = "é token=0123456789abcdef0 end AKIAABCDEFGHIJKLMN"
    assert mask(text) == "é [secret] end [secret]"
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(masked("text")).collect()] == ["é [secret] end [secret]", None, ""]
