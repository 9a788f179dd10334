import pytest

from tabwright.llm import (
    census,
    conversation_trie,
    decontamination,
    hmm,
    jaccard_join,
    periodic_runs,
    ppm,
    prefix_tree,
    vector_search,
)


@pytest.fixture(params=["ordinary", "huge"])
def at_any_size(request, monkeypatch):
    """Run a test with the default limits, then with tiny limits that force many shards, hops, blocks and tiles."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(census, "SHARD_BYTES", 25_000)
        monkeypatch.setattr(census, "FAN_OUT", 3)
        monkeypatch.setattr(conversation_trie, "PIECE_IDS", 3)
        monkeypatch.setattr(conversation_trie, "WINDOW_TURNS", 6)
        monkeypatch.setattr(decontamination, "SHARD_BYTES", 2_000)
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1_000)
        monkeypatch.setattr(hmm, "BATCH_SYMBOLS", 500)
        monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
        monkeypatch.setattr(periodic_runs, "SHARD_BYTES", 500)
        monkeypatch.setattr(prefix_tree, "MEMBERSHIP_CELLS", 200)
        monkeypatch.setattr(ppm, "CHUNK_BYTES", 1_000)
        monkeypatch.setattr(vector_search, "CELL_COMPONENTS", 1_000)
        monkeypatch.setattr(vector_search, "ACCUMULATORS", 300)
