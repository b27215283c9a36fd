"""Live reassembly and detection with Structured Streaming."""
