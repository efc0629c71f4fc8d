"""Tests for compiling the Java classes on the driver host."""

import subprocess
import zipfile

from pagemill import java


def test_build_jar_limits_compiler_heap_size(spark, tmp_path, monkeypatch):
    commands, original_run = [], subprocess.run

    def spy_run(command, **kwargs):
        commands.append(command)
        return original_run(command, **kwargs)

    monkeypatch.setattr(java.SparkFiles, "getRootDirectory", lambda: str(tmp_path))
    monkeypatch.setattr(subprocess, "run", spy_run)
    with zipfile.ZipFile(java.build_jar(spark)) as jar:
        assert "pagemill/ForestGrower.class" in jar.namelist()
    assert "-J-Xmx256m" in commands[0]
