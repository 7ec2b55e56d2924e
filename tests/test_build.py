import glob

from polymask import jvm


def test_class_path_comes_from_the_running_spark(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(glob, "glob", lambda *a, **k: [])  # no jar can be listed beside the Python package
    monkeypatch.setenv("POLYMASK_CACHE", str(tmp_path))
    monkeypatch.setenv("HOME", str(tmp_path))
    monkeypatch.setattr(jvm.tempfile, "gettempdir", lambda: str(tmp_path / "none"))
    assert "jts" in jvm.class_path(spark)
    assert jvm.build_jar(spark).startswith(str(tmp_path))
