"""XXH64 implemented in DuckDB SQL. The loan split is ordered by this hash, which DuckDB does not provide."""

# The five primes of the XXH64 specification.
P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5
MODULUS = f"{2**64}::UHUGEINT"


def _uint64(number: int) -> str:
    return f"{number % 2**64}::UHUGEINT"


def _add(*terms: str) -> str:
    return f"(({' + '.join(terms)}) % {MODULUS})"


def _multiply(value: str, factor: int) -> str:
    return f"({value} * {_uint64(factor)} % {MODULUS})"


def _let(value: str, body: str) -> str:
    return f"list_transform([{value}], lambda x: {body})[1]"


def _rotate_left(value: str, bits: int) -> str:
    return _let(value, f"{_multiply('x', 2**bits)} + x // {_uint64(2 ** (64 - bits))}")


def _xor_shift(value: str, bits: int) -> str:
    return _let(value, f"xor(x, x // {_uint64(2**bits)})")


def _round(state: str, lane: str) -> str:
    return _multiply(_rotate_left(_add(state, _multiply(lane, P2)), 31), P1)


def _consume_words(
    state: str, width: int, start: str, stop: str, stride: int, update_expr: str
) -> str:
    """Build an expression that folds little-endian words of ``width`` bytes into ``state``."""
    word = f"('0x' || array_to_string(list_reverse(bytes[at_ + 1:at_ + {width}]), ''))::UBIGINT::UHUGEINT"
    words = f"list_transform(range({start}, {stop}, {stride}), lambda at_: {word})"
    return f"list_reduce(list_prepend({state}, {words}), lambda state, word: {update_expr})"


def with_hash(relation: str, column: str, seed: int) -> str:
    """Build a query that adds ``hash`` to ``relation``: the signed XXH64 of a string column's UTF-8 bytes."""
    stripes_end, words64_end, words32_end = (
        f"len(bytes) // {width} * {width}" for width in (32, 8, 4)
    )
    lanes = [
        _consume_words(
            _uint64(initial_state),
            8,
            str(8 * lane),
            stripes_end,
            32,
            _round("state", "word"),
        )
        for lane, initial_state in enumerate(
            [seed + P1 + P2, seed + P2, seed, seed - P1]
        )
    ]
    merged = _add(
        *[
            _rotate_left(f"lanes[{lane}]", bits)
            for lane, bits in enumerate([1, 7, 12, 18], start=1)
        ]
    )
    for lane in range(1, 5):
        merged = _add(
            _multiply(f"xor({merged}, {_round(_uint64(0), f'lanes[{lane}]')})", P1),
            _uint64(P4),
        )

    def mix_tail(mixed_word: str, bits: int, factor: int, offset: int) -> str:
        return _add(
            _multiply(_rotate_left(f"xor(state, {mixed_word})", bits), factor),
            _uint64(offset),
        )

    stages = [
        _add(
            f"CASE WHEN len(bytes) >= 32 THEN {merged} ELSE {_uint64(seed + P5)} END",
            "len(bytes)::UHUGEINT",
        ),
        _consume_words(
            "hash",
            8,
            stripes_end,
            words64_end,
            8,
            mix_tail(_round(_uint64(0), "word"), 27, P1, P4),
        ),
        _consume_words(
            "hash",
            4,
            words64_end,
            words32_end,
            4,
            mix_tail(_multiply("word", P1), 23, P2, P3),
        ),
        _consume_words(
            "hash",
            1,
            words32_end,
            "len(bytes)",
            1,
            mix_tail(_multiply("word", P5), 11, P1, 0),
        ),
        _xor_shift(
            _multiply(_xor_shift(_multiply(_xor_shift("hash", 33), P2), 29), P3), 32
        ),
        f"(hash::HUGEINT + {2**63}) % {2**64} - {2**63}",
    ]
    query = f"SELECT *, regexp_extract_all(hex(encode({column})), '..') AS bytes FROM {relation}"
    query = f"SELECT *, [{', '.join(lanes)}] AS lanes, 0 AS hash FROM ({query})"
    for stage in stages:
        query = f"SELECT * REPLACE ({stage} AS hash) FROM ({query})"
    return f"SELECT * EXCLUDE (bytes, lanes) FROM ({query})"
