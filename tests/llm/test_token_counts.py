import numpy as np
import pytest

from netsentry.llm.token_counts import count_tokens


def write(folder, files, width=4):
    for name, ids in files.items():
        (folder / name).write_bytes(np.array(ids, f"<u{width}").tobytes())


def brute(ids, end):
    """(document, start, n_tokens) by reading one id after the other."""
    out, start = [], 0
    for i, x in enumerate([*ids, end] if ids and ids[-1] != end else ids):
        if x == end:
            out.append((len(out), start, i - start))
            start = i + 1
    return out


@pytest.mark.parametrize("width", [2, 4])
def test_matches_sequential_read(spark, tmp_path, width):
    rng = np.random.default_rng(4)
    files = {f"f{i}": rng.choice([9, 5, 6, 7, 9 * 256], n, p=[.1, .3, .3, .2, .1]).tolist() for i, n in enumerate([1, 7, 8, 300])}
    files |= {"empty": [], "long": [5] * 50 + [9], "open": [9, 9] + [5] * 30, "ends": [9] * 16}
    write(tmp_path, files, width)
    got = count_tokens(spark, str(tmp_path), 9, width, block_tokens=8).collect()
    for name, ids in files.items():
        rows = sorted((r.document, r.start, r.n_tokens) for r in got if r.file.endswith("/" + name))
        assert rows == brute(ids, 9), name


def test_partial_id_is_an_error(spark, tmp_path):
    (tmp_path / "bad").write_bytes(b"12345")
    with pytest.raises(Exception, match="partial token id"):
        count_tokens(spark, str(tmp_path), 9).collect()
