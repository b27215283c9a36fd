"""Capture files cut in parts, folders with files of any name, and scans of one large file. All frames are made up."""

import os
import random
import struct

import pytest
from flowmatch.sources.tables import list_rule_files


def capture(frames, order="<", magic=0xA1B2C3D4, first=1_772_000_000):
    records = [struct.pack(order + "IIII", first + i // 9, i % 9 * 1000, len(f), len(f) + i % 3) + f for i, f in enumerate(frames)]
    return struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 1 << 18, 1) + b"".join(records)


def write(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


@pytest.fixture(scope="module")
def files():
    rng = random.Random(12)
    frames = [rng.randbytes(rng.choice([0, 5, 60, 60, 400, 1500])) for _ in range(2500)]
    decoy = capture([b"inner" * 9] * 300)[24:]  # a frame that holds records of its own
    return {"s1/s1_000001.pcap": capture(frames), "s1/_hidden.pcap": capture(frames[:700], ">"),
            "s1/.dot_000003.pcap": capture(frames[:40], ">", 0xA1B23C4D), "s2/decoy_000002": capture([*frames[:9], decoy, *frames[:30], decoy]),
            "s2/cut_000001.pcap": capture(frames[:900])[:-3], "s2/ends_in_decoy.pcap": capture([*frames[:50], decoy])[:-40],
            "s2/empty.pcap": capture([]), "s2/nothing.pcap": b"", "s2/text.pcap": b"not a capture at all" * 900,
            "s2/huge_record.pcap": capture([b"x" * 90_000, b"y"])}


def test_rule_files_of_any_name_count(spark, tmp_path):
    write(tmp_path, {"_local.rules": b"one", ".hidden/x.rules": "zwölf".encode(), "a/b.txt": b""})
    assert {(r.rule_file, r.body) for r in list_rule_files(spark, str(tmp_path)).collect()} == {
        ("_local.rules", "one"), (".hidden/x.rules", "zwölf"), ("a/b.txt", "")}
