"""Find CSV record boundaries by tracking quote state across the lines of a file block.

A record is a sequence of consecutive lines with exactly as many fields as the header. A line that
starts no such sequence is emitted as its own record. A multiline record starts and ends on lines
with an odd quote count and has only even counts in between, so if it turns out to be malformed,
none of its inner lines can start another multiline record.
"""

import itertools
import re
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from custlens.sources.csv_records import FIELD_PATTERN, OPEN_FIELD_PATTERN

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for `OpenRecord.first` when the record started in an earlier block.
INHERITED = -1
RECORDS_PER_BATCH = 10_000

BLOCK_SUMMARY_SCHEMA = (
    "file_name string, block long, first_line string, "
    "outcomes array<struct<completed_at: long, first: long, commas: long>>"
)
RECORD_SCHEMA = "file_name string, csv_text string"

_VALID_QUOTING_PATTERN = re.compile(
    rf"(?:{FIELD_PATTERN},)*+(?:{FIELD_PATTERN}\r?|{OPEN_FIELD_PATTERN})"
)


class OpenRecord(NamedTuple):
    """State of a record with an unclosed quote: its first line's position and delimiter count."""

    first: int
    commas: int


class CsvBlockParser(NamedTuple):
    """Parser for records with `n_fields` fields.

    Lines matching the optional `stands_alone` pattern never continue a multiline record.
    """

    n_fields: int
    stands_alone: re.Pattern | None = None

    def advance(
        self, state: OpenRecord | None, position: int, line: str
    ) -> tuple[OpenRecord | None, bool]:
        """Consume a line and return the next state and whether it completed the open record."""
        has_odd_quotes = line.count('"') % 2
        if state and not (self.stands_alone and self.stands_alone.fullmatch(line)):
            commas = state.commas + self._commas(f'"{line}')
            if has_odd_quotes and commas == self.n_fields - 1:
                return None, True
            if not has_odd_quotes and commas < self.n_fields:
                return OpenRecord(state.first, commas), False
        opens_record = has_odd_quotes and (commas := self._commas(line)) < self.n_fields
        return OpenRecord(position, commas) if opens_record else None, False

    def outlines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield a BLOCK_SUMMARY_SCHEMA row per block, with an outcome for each initial state.

        Outcome i is for an open record with i delimiters, and the last is for no open record. Each
        gives the position where that record completes, if any, and the state at the block's end.
        """
        initial_states = [
            *(OpenRecord(INHERITED, commas) for commas in range(self.n_fields)),
            None,
        ]
        for (file_name, block), parts in _iter_blocks(batches):
            states, completed_at, header = (
                list(initial_states),
                [None] * len(initial_states),
                None,
            )
            for part in parts:
                if block == 0 and header is None:
                    header, part = part["line"][0].as_py(), part[1:]
                for position, line in zip(
                    part["place"].to_numpy().tolist(), _lines_to_numpy(part)
                ):
                    if '"' not in line and not (self.stands_alone and any(states)):
                        continue
                    transitions = {
                        state: self.advance(state, position, line)
                        for state in set(states)
                    }
                    for index, state in enumerate(states):
                        states[index], is_complete = transitions[state]
                        if is_complete and state.first == INHERITED:
                            completed_at[index] = position
            outcomes = [
                (end, *(state or (None, None)))
                for end, state in zip(completed_at, states)
            ]
            yield file_name, block, header, outcomes

    def records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield RECORD_SCHEMA batches. Records that span blocks must already have been removed."""
        for (file_name, block), parts in _iter_blocks(batches):
            lines = itertools.chain.from_iterable(map(_lines_to_numpy, parts))
            record_texts = self._texts(itertools.islice(lines, int(block == 0), None))
            while chunk := list(itertools.islice(record_texts, RECORDS_PER_BATCH)):
                file_names = pa.repeat(file_name, len(chunk))
                yield pa.record_batch({"file_name": file_names, "csv_text": chunk})

    def _texts(self, lines: Iterable[str]) -> Iterator[str]:
        state, buffer = None, []
        for position, line in enumerate(lines):
            if not state and '"' not in line:
                yield line
                continue
            state, is_complete = self.advance(state, position, line)
            if is_complete:
                line, buffer = "\n".join([*buffer, line]), []
            if not state or state.first == position:
                yield from buffer
                buffer = []
            if state:
                buffer.append(line)
            else:
                yield line
        yield from buffer

    def _commas(self, text: str) -> int:
        """Count unquoted commas. Invalid quoting returns `n_fields`, too many for any record."""
        unquoted = "".join(text.split('"')[::2])
        return (
            unquoted.count(",")
            if _VALID_QUOTING_PATTERN.fullmatch(text)
            else self.n_fields
        )


def _lines_to_numpy(part: pa.RecordBatch) -> np.ndarray:
    return part["line"].to_numpy(zero_copy_only=False)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Split a task's batches at block boundaries and group the slices by (file_name, block)."""

    def split_by_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1])
            for key in ("file_name", "block")
        )
        boundaries = [0, *np.flatnonzero(pc.or_(*changes)) + 1, len(batch)]
        return [batch[start:end] for start, end in itertools.pairwise(boundaries)]

    parts = itertools.chain.from_iterable(
        split_by_block(batch) for batch in batches if len(batch)
    )
    return itertools.groupby(
        parts, lambda p: (p["file_name"][0].as_py(), p["block"][0].as_py())
    )
