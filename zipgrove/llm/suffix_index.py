"""An incremental suffix array index, compacted with the logarithmic method of Bentley and Saxe."""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipgrove.llm.commits import CommitLog
from zipgrove.llm.frames import deduplicate_texts
from zipgrove.llm.suffix_arrays import (
    MATCHES,
    PARCELS,
    IndexLayout,
    IndexLevel,
    build_parcels,
    scan_and_merge,
)
from zipgrove.sources.files import Location, literal_glob
from zipgrove.staging import scratch_scope

# Maximum bytes of text indexed per shard, which bounds task memory.
MAX_SHARD_BYTES = 32 << 20

# Two levels are merged unless the older one is larger by more than this factor.
_LEVEL_GROWTH_FACTOR = 1.5


class SuffixIndex:
    """Suffix arrays for all indexed batches, stored in levels of geometrically decreasing size.

    All levels are sharded by the same hash, so only a new batch's suffixes are ever shuffled.
    `layout` is the initial layout of a new index. The shard count doubles whenever the text per
    shard would exceed `shard_bytes`, and older levels keep their sharding until their next merge.
    Merged levels are deleted if this instance wrote them; otherwise they are left unreferenced.
    """

    def __init__(
        self, folder: Location, layout: IndexLayout, shard_bytes: int = MAX_SHARD_BYTES
    ):
        self._log = CommitLog(folder)
        self._initial = {"layout": asdict(layout), "levels": [], "matches": []}
        self._written: dict[str, Location] = {}
        self._shard_bytes = shard_bytes

    @property
    def _state(self) -> dict:
        return self._log.state(self._initial)

    @property
    def layout(self) -> IndexLayout:
        return IndexLayout(**self._state["layout"])

    @property
    def level_sizes(self) -> list[int]:
        """The bytes of text indexed by each level, oldest first."""
        return [level["bytes"] for level in self._state["levels"]]

    @scratch_scope()
    def add(self, batch_id: str, documents: DataFrame) -> bool:
        """Index new documents, in any id order. Return False if the batch was already committed."""
        if batch_id in self._log:
            return False
        texts = deduplicate_texts(documents)
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        layout = self._layout_for(sum(self.level_sizes) + text_bytes)
        retained_levels = list(self._state["levels"])
        levels_to_merge = []
        while (
            retained_levels
            and retained_levels[-1]["bytes"] <= _LEVEL_GROWTH_FACTOR * text_bytes
        ):
            levels_to_merge.append(retained_levels.pop())
            text_bytes += levels_to_merge[-1]["bytes"]

        root = self._log.folder
        level_folder = self._log.new_folder("level")
        matches_folder = self._log.new_folder("matches")
        scan_shard = partial(
            scan_and_merge,
            layout=layout,
            kept=[
                IndexLevel(f"{root}/{level['name']}", level["shards"])
                for level in retained_levels
            ],
            absorbed=[
                IndexLevel(f"{root}/{level['name']}", level["shards"])
                for level in levels_to_merge
            ],
            target=str(level_folder),
        )
        all_shards = root.spark.range(layout.shards).toDF("shard")
        (
            texts.mapInArrow(partial(build_parcels, layout=layout), PARCELS)
            .unionByName(all_shards, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(lambda shard_table: scan_shard(shard_table), MATCHES)
            .write.parquet(str(matches_folder), mode="append")
        )
        state_updates = {
            "layout": asdict(layout),
            "levels": [
                *retained_levels,
                {
                    "name": level_folder.name,
                    "bytes": text_bytes,
                    "shards": layout.shards,
                },
            ],
            "matches": [*self._state["matches"], matches_folder.name],
        }
        self._log.commit(batch_id, self._state | state_updates)

        self._written[level_folder.name] = level_folder
        for level in levels_to_merge:
            if level["name"] in self._written:
                self._written.pop(level["name"]).discard()
        return True

    def _layout_for(self, text_bytes: int) -> IndexLayout:
        layout = self.layout
        doublings = (
            max(text_bytes - 1, 0) // (layout.shards * self._shard_bytes)
        ).bit_length()
        return replace(layout, shards=layout.shards << doublings)

    def matches(self) -> DataFrame:
        """Return the runs of `windows` from `start` whose selected suffix has a duplicate prefix.

        These candidates include every occurrence of every duplicate window in the indexed texts.
        """
        root = self._log.folder
        paths = [literal_glob(f"{root}/{name}") for name in self._state["matches"]]
        return root.spark.read.schema(MATCHES).parquet(*paths)
