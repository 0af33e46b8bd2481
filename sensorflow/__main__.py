"""Run ``python -m sensorflow <command>``; see sensorflow.cli."""

from sensorflow.cli import main

raise SystemExit(main())
