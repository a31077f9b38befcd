"""Files moved to their places in large numbers."""

import pytest

from keelson.sources.fs import move_contents, names, write_new_file
from keelson.sources.locations import new_location


def test_many_files_move_with_few_calls_each(spark, monkeypatch):
    at, root = new_location(spark, "parts"), new_location(spark, "placed")
    for i in range(30):
        write_new_file(spark, f"{at}/{i}/part-{i}.txt", str(i))
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(a[0]) or send(*a, **k))
    assert move_contents(spark, ((f"{at}/{i}", f"{root}/{i % 2}/{i}.txt") for i in range(30))) == 30
    monkeypatch.undo()
    assert names(spark, f"{root}/1") == sorted(f"{i}.txt" for i in range(1, 30, 2))
    assert len([c for c in calls if not c.startswith("m\n")]) < 20 * 30


def test_moving_never_replaces_a_file(spark):
    at, root = new_location(spark, "parts"), new_location(spark, "placed")
    write_new_file(spark, f"{at}/part-0.txt", "new")
    write_new_file(spark, f"{root}/a.txt", "old")
    with pytest.raises(FileExistsError):
        move_contents(spark, [(at, f"{root}/a.txt")])
    assert names(spark, at) == ["part-0.txt"]
