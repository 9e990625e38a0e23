import hashlib

from ledgerloom.functions.keccak import keccak256, keccak256_hex


def test_sha3_padding_matches_hashlib():
    for data in [b"", b"abc", b"x" * 135, b"x" * 136, b"x" * 137, bytes(range(256)) * 3]:
        assert keccak256(data, pad_byte=0x06) == hashlib.sha3_256(data).digest()


def test_known_event_hashes():
    assert keccak256_hex("") == "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert keccak256_hex("Transfer(address,address,uint256)") == \
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    assert keccak256_hex("Approval(address,address,uint256)") == \
        "0x8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"


def test_known_method_ids_and_collision():
    ids = {s: keccak256_hex(s)[:10] for s in [
        "transfer(address,uint256)", "approve(address,uint256)", "submit((address,uint256)[])",
        "burn(uint256)", "collate_propagate_storage(bytes16)", "deposit()"]}
    assert ids["transfer(address,uint256)"] == "0xa9059cbb"
    assert ids["approve(address,uint256)"] == "0x095ea7b3"
    assert ids["submit((address,uint256)[])"] == "0xcaea8c10"
    assert ids["deposit()"] == "0xd0e30db0"
    assert ids["burn(uint256)"] == ids["collate_propagate_storage(bytes16)"] == "0x42966c68"


def test_vectorized_matches_scalar():
    import random
    from ledgerloom.functions.keccak import keccak256_many
    rng = random.Random(7)
    msgs = [bytes(rng.getrandbits(8) for _ in range(n)) for n in
            [0, 1, 134, 135, 136, 137, 271, 272, 300] + [rng.randrange(0, 400) for _ in range(50)]]
    assert keccak256_many(msgs) == [keccak256(m) for m in msgs]
