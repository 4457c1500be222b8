import sys

from playgauge.cli import main

sys.exit(main())
