"""sensorflow: a Spark job that turns JSON temperature messages into Celsius log lines.

Sensors publish Kelvin readings as JSON messages to a topic. The job decodes each
message, validates it strictly, looks the sensor up in a registry, drops readings of
disabled sensors, converts Kelvin to Celsius in 32-bit arithmetic and writes one
line per reading. Rejected messages go to a quarantine table, or stop the job in
strict mode. The same transforms run as a batch job or as a checkpointed
Structured Streaming query.
"""

__version__ = "0.1.0"
