"""Test the transducer against the dictionary it was compiled from."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm.arrays import byte_view
from stationlake.llm.transducer import compile_transducer, mmap_transducer

STRINGS = st.lists(st.sampled_from([0, 63, 64, 97, 255]), min_size=1, max_size=5).map(
    bytes
)


@given(
    st.dictionaries(STRINGS, st.lists(st.integers(0, 3), max_size=3)), st.lists(STRINGS)
)
@settings(deadline=None)
def test_lookup_matches_source_dictionary(entries, extra_keys):
    lookup_keys = [*extra_keys, b"", *entries]

    found_mask, ids = compile_transducer(entries).lookup(pa.array(lookup_keys))

    assert found_mask.tolist() == [key in entries for key in lookup_keys]
    assert ids.to_pylist() == [entries[key] for key in lookup_keys if key in entries]


@given(st.lists(STRINGS, unique=True), st.lists(STRINGS))
@settings(deadline=None)
def test_finds_all_occurrences_without_crossing_string_boundaries(pieces, strings):
    data, offsets = byte_view(pa.array(strings, pa.binary()))
    transducer = compile_transducer(
        {piece: [piece_id] for piece_id, piece in enumerate(pieces)}
    )

    matches = transducer.occurrences(data, offsets)

    assert sorted(matches.T.tolist()) == sorted(
        [offset + pos, offset + pos + len(piece), piece_id]
        for string, offset in zip(strings, offsets)
        for piece_id, piece in enumerate(pieces)
        for pos in range(len(string))
        if string.startswith(piece, pos)
    )


def test_shares_suffix_states_and_round_trips_through_mmap(tmp_path):
    suffixes = {b"": [], b"ed": [8], b"ing": [9]}
    stems = {b"w": [1], b"t": [2], b"b": [3]}
    entries = {a + b"alk" + b: stems[a] + suffixes[b] for a in stems for b in suffixes}
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries).to_bytes())

    transducer = mmap_transducer(str(tmp_path / "lexicon"))

    # Nine states: the start state, four for the stems, one after "e", two in "ing", and the end state.
    assert len(transducer.final_outputs) == 9
    assert transducer.lookup(pa.array(list(entries)))[1].to_pylist() == list(
        entries.values()
    )
    assert not transducer.labels.flags.writeable
