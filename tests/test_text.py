from starload.functions.frames import create_local_df
from starload.functions.text import pack_key


def test_pack_key_keeps_similar_keys_distinct(spark):
    key = "6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a6a"
    similar_keys = [key.upper(), key.replace("-", ""), f"{key}\n", "j" * 16, ""]
    keys_df = create_local_df(
        spark, [(value,) for value in [key, key, None, *similar_keys]], "key string"
    )
    packed_by_key = dict(keys_df.select("key", pack_key("key")).collect())
    assert packed_by_key.pop(None) is None and packed_by_key[key] == b"j" * 16
    assert len(set(map(bytes, packed_by_key.values()))) == 1 + len(similar_keys)
