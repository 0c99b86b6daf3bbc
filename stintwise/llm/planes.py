"""File format that stores token ids as compressed byte planes.

Ids are unsigned 32-bit integers, grouped into fixed-size chunks. Each chunk is transposed into four planes: the least
significant byte of every id, then the next byte, and so on. The high-order planes vary little or not at all, so they
compress much better separately. All numbers are little-endian.

    planes    one checksummed zstandard frame per plane per chunk
    index     uint64 start offset of each frame, followed by the end offset of the last frame
    trailer   uint64 number of ids, uint32 ids per chunk, the magic bytes "IDP1"
"""

import math
import struct
from typing import BinaryIO

import numpy as np
import zstandard

ID_TYPE = np.dtype("<u4")
CHUNK_IDS = 1 << 16

_PLANES = ID_TYPE.itemsize
_OFFSET_TYPE = np.dtype("<u8")
_TRAILER = struct.Struct("<QI4s")
_MAGIC = b"IDP1"


class PlaneWriter:
    """Writes ids to a stream incrementally, buffering less than one chunk between calls."""

    def __init__(self, stream: BinaryIO, chunk_ids: int = CHUNK_IDS) -> None:
        self._stream, self._chunk_ids = stream, chunk_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.zeros(0, ID_TYPE)
        self._offsets = [0]
        self.ids_n = 0

    def append(self, ids: np.ndarray) -> None:
        self.ids_n += len(ids)
        self._waiting = np.concatenate([self._waiting, ids.astype(ID_TYPE)])
        while len(self._waiting) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(np.array(self._offsets, _OFFSET_TYPE).tobytes())
        self._stream.write(_TRAILER.pack(self.ids_n, self._chunk_ids, _MAGIC))

    def _write_chunk(self) -> None:
        chunk, self._waiting = (
            self._waiting[: self._chunk_ids],
            self._waiting[self._chunk_ids :],
        )
        for plane in chunk.view(np.uint8).reshape(-1, _PLANES).T.copy():
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads any range of ids from a seekable stream, decompressing only the chunks that overlap the range."""

    def __init__(self, stream: BinaryIO) -> None:
        stream.seek(-_TRAILER.size, 2)
        self.ids_n, self._chunk_ids, magic = _TRAILER.unpack(stream.read(_TRAILER.size))
        if magic != _MAGIC:
            raise ValueError("not a finished file of token ids")
        index_bytes = (
            math.ceil(self.ids_n / self._chunk_ids) * _PLANES + 1
        ) * _OFFSET_TYPE.itemsize
        stream.seek(-_TRAILER.size - index_bytes, 2)
        self._offsets = np.frombuffer(stream.read(index_bytes), _OFFSET_TYPE).tolist()
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._open_number, self._open_chunk = None, None

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.ids_n:
            raise IndexError(
                f"the file has {self.ids_n} ids, so not {count} from {start} on"
            )
        ids, num_read = np.empty(count, ID_TYPE), 0
        while num_read < count:
            chunk_index, chunk_offset = divmod(start + num_read, self._chunk_ids)
            chunk_slice = self._chunk(chunk_index)[
                chunk_offset : chunk_offset + count - num_read
            ]
            ids[num_read : num_read + len(chunk_slice)] = chunk_slice
            num_read += len(chunk_slice)
        return ids

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._open_number:
            offsets = self._offsets[
                chunk_index * _PLANES : (chunk_index + 1) * _PLANES + 1
            ]
            self._stream.seek(offsets[0])
            frames = [
                self._stream.read(end - start)
                for start, end in zip(offsets, offsets[1:])
            ]
            planes = [
                np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                for frame in frames
            ]
            self._open_number, self._open_chunk = (
                chunk_index,
                np.column_stack(planes).view(ID_TYPE).ravel(),
            )
        return self._open_chunk
