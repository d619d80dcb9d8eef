from carrel.cli import main

raise SystemExit(main())
